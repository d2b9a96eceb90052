-- uses: stg_opportunities, dim_accounts, first_activity, fct_leads, fct_mqls, fct_opportunities
-- uses: fct_metric_values, team_amount_variants, source_freshness
WITH results (check_name, rows_checked, violations) AS (
    SELECT 'stg_opportunities.opp_id', count(*), count(*) - count(opp_id)
    FROM stg_opportunities
    UNION ALL
    SELECT 'stg_opportunities.account_id', count(*), count(*) - count(account_id)
    FROM stg_opportunities
    UNION ALL
    SELECT 'dim_accounts.segment', count(*), count(*) - count(segment)
    FROM dim_accounts
    UNION ALL
    SELECT 'first_activity.lead_id', count(*), count(*) - count(lead_id)
    FROM first_activity
    UNION ALL
    SELECT 'fct_leads.lead_id', count(*), count(*) - count(lead_id)
    FROM fct_leads
    UNION ALL
    SELECT 'fct_leads.segment', count(*), count(*) - count(segment)
    FROM fct_leads
    UNION ALL
    SELECT 'fct_leads.lifecycle_stage', count(*), count(*) - count(lifecycle_stage)
    FROM fct_leads
    UNION ALL
    SELECT 'fct_mqls.mql_at', count(*), count(*) - count(mql_at)
    FROM fct_mqls
    UNION ALL
    SELECT 'fct_opportunities.opp_amount', count(*), count(*) - count(opp_amount)
    FROM fct_opportunities
    UNION ALL
    SELECT 'fct_opportunities.opp_stage', count(*), count(*) - count(opp_stage)
    FROM fct_opportunities
    UNION ALL
    SELECT 'fct_opportunities.created_date', count(*), count(*) - count(created_date)
    FROM fct_opportunities
    UNION ALL
    SELECT 'fct_opportunities.segment', count(*), count(*) - count(segment)
    FROM fct_opportunities
    UNION ALL
    SELECT 'fct_metric_values.value', count(*), count(*) - count(value)
    FROM fct_metric_values
    UNION ALL
    SELECT 'team_amount_variants.variant_value', count(*), count(*) - count(variant_value)
    FROM team_amount_variants
    UNION ALL
    SELECT 'source_freshness.last_synced_at', count(*), count(*) - count(last_synced_at)
    FROM source_freshness
)
SELECT * FROM results
