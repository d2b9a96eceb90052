-- uses: lifecycle_events, stg_opportunities, stg_contacts, fct_leads, fct_opportunities
-- uses: fct_opportunity_stage, attribution_touches
WITH results (check_name, rows_checked, violations, surplus_rows) AS (
    SELECT 'raw_sf_accounts', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT account_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_sf_accounts
    )
    UNION ALL
    SELECT 'raw_sf_users', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT user_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_sf_users
    )
    UNION ALL
    SELECT 'raw_sf_opportunity_stage_history', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT history_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_sf_opportunity_stage_history
    )
    UNION ALL
    SELECT 'raw_sf_activities', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT activity_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_sf_activities
    )
    UNION ALL
    SELECT 'raw_hs_marketing_events', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT event_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_hs_marketing_events
    )
    UNION ALL
    SELECT 'raw_hs_lead_score_history', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT score_event_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_hs_lead_score_history
    )
    UNION ALL
    SELECT 'raw_ref_id_crosswalk', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT hs_contact_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_ref_id_crosswalk
    )
    UNION ALL
    SELECT 'raw_hs_lifecycle_history', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT (hs_contact_id, lifecycle_stage) AS k, row_number() OVER (PARTITION BY k) AS n
        FROM raw_hs_lifecycle_history
    )
    UNION ALL
    SELECT 'lifecycle_events', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT (hs_contact_id, lifecycle_stage) AS k, row_number() OVER (PARTITION BY k) AS n
        FROM lifecycle_events
    )
    UNION ALL
    SELECT 'stg_opportunities', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT (account_id, opp_name, created_date) AS k, row_number() OVER (PARTITION BY k) AS n
        FROM stg_opportunities
    )
    UNION ALL
    SELECT 'stg_contacts', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT email AS k, row_number() OVER (PARTITION BY k) AS n
        FROM stg_contacts
    )
    UNION ALL
    SELECT 'fct_leads', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT lead_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM fct_leads
    )
    UNION ALL
    SELECT 'fct_opportunities', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT opp_id AS k, row_number() OVER (PARTITION BY k) AS n
        FROM fct_opportunities
    )
    UNION ALL
    SELECT 'fct_opportunity_stage', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT (opp_id, stage_num) AS k, row_number() OVER (PARTITION BY k) AS n
        FROM fct_opportunity_stage
    )
    UNION ALL
    SELECT 'attribution_touches', count(*), count(k) FILTER (n = 2), count(k) FILTER (n > 1)
    FROM (
        SELECT (opp_id, event_id) AS k, row_number() OVER (PARTITION BY k) AS n
        FROM attribution_touches
    )
)
SELECT * FROM results
