-- uses: stg_stage_history, stg_opportunities, fct_mqls, fct_leads, fct_opportunities
-- uses: dim_accounts, dim_users
WITH results (check_name, rows_checked, violations, missing_parents) AS (
    SELECT 'stg_stage_history.opp_id', count(*), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT if(opp_id IN (SELECT opp_id FROM stg_opportunities), NULL, opp_id) AS orphan
        FROM stg_stage_history
    )
    UNION ALL
    SELECT 'fct_mqls.lead_id', count(*), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT if(lead_id IN (SELECT lead_id FROM fct_leads), NULL, lead_id) AS orphan
        FROM fct_mqls
    )
    UNION ALL
    SELECT 'fct_opportunities.account_id', count(*), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT if(account_id IN (SELECT account_id FROM dim_accounts), NULL, account_id) AS orphan
        FROM fct_opportunities
    )
    UNION ALL
    SELECT 'fct_opportunities.owner_id', count(*), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT if(owner_id IN (SELECT user_id FROM dim_users), NULL, owner_id) AS orphan
        FROM fct_opportunities
    )
)
SELECT * FROM results
