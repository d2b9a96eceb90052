-- uses: dim_accounts, dim_users, fct_leads, fct_opportunities, stg_opportunities, stg_contacts
WITH results (check_name, rows_checked, violations, bad_rows) AS (
    SELECT 'dim_accounts.segment', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            segment AS v,
            if(v IN ('SMB', 'Mid-Market', 'Enterprise'), NULL, v) AS bad
        FROM dim_accounts
    )
    UNION ALL
    SELECT 'dim_users.segment', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            segment AS v,
            if(v IN ('SMB', 'Mid-Market', 'Enterprise'), NULL, v) AS bad
        FROM dim_users
    )
    UNION ALL
    SELECT 'fct_leads.segment', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            segment AS v,
            if(v IN ('SMB', 'Mid-Market', 'Enterprise'), NULL, v) AS bad
        FROM fct_leads
    )
    UNION ALL
    SELECT 'fct_opportunities.segment', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            segment AS v,
            if(v IN ('SMB', 'Mid-Market', 'Enterprise'), NULL, v) AS bad
        FROM fct_opportunities
    )
    UNION ALL
    SELECT 'dim_users.role', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            role AS v,
            if(v IN ('SDR', 'AE', 'AM'), NULL, v) AS bad
        FROM dim_users
    )
    UNION ALL
    SELECT 'stg_opportunities.opp_stage_num', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            opp_stage_num AS v,
            if(v IN (0, 1, 2, 3, 4, 5, 6), NULL, v) AS bad
        FROM stg_opportunities
    )
    UNION ALL
    SELECT 'stg_opportunities.lead_source', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            lead_source AS v,
            if(v IN ('Inbound', 'Outbound', 'Partner', 'Event', 'Referral', 'Content', 'Paid'), NULL, v) AS bad
        FROM stg_opportunities
    )
    UNION ALL
    SELECT 'stg_contacts.lead_source', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            lead_source AS v,
            if(v IN ('Inbound', 'Outbound', 'Partner', 'Event', 'Referral', 'Content', 'Paid'), NULL, v) AS bad
        FROM stg_contacts
    )
    UNION ALL
    SELECT 'raw_hs_lifecycle_history.lifecycle_stage', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            lifecycle_stage AS v,
            if(v IN ('New', 'MQL', 'SAL', 'SQL', 'Opportunity'), NULL, v) AS bad
        FROM raw_hs_lifecycle_history
    )
    UNION ALL
    SELECT 'fct_leads.lifecycle_stage', count(*), count(DISTINCT bad), count(bad)
    FROM (
        SELECT
            lifecycle_stage AS v,
            if(v IN ('New', 'MQL', 'SAL', 'SQL', 'Opportunity', 'Closed Won', 'Closed Lost'), NULL, v) AS bad
        FROM fct_leads
    )
)
SELECT * FROM results
