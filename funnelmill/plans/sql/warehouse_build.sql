-- uses: dim_date, dim_accounts, dim_users, fct_opportunities, fct_leads, fct_mqls
-- uses: fct_opportunity_stage, fct_funnel_conversion, fct_stage_velocity, fct_cohort_progression
-- uses: attribution_touches, fct_attribution, attribution_by_campaign, fct_metric_values
-- uses: dim_metric_catalog, team_amount_variants, metric_reconciliation, source_freshness
WITH results (mart_name, row_count, column_count) AS (
    SELECT 'dim_date', count(*), 6 FROM dim_date
    UNION ALL
    SELECT 'dim_accounts', count(*), 8 FROM dim_accounts
    UNION ALL
    SELECT 'dim_users', count(*), 7 FROM dim_users
    UNION ALL
    SELECT 'fct_opportunities', count(*), 24 FROM fct_opportunities
    UNION ALL
    SELECT 'fct_leads', count(*), 23 FROM fct_leads
    UNION ALL
    SELECT 'fct_mqls', count(*), 6 FROM fct_mqls
    UNION ALL
    SELECT 'fct_opportunity_stage', count(*), 8 FROM fct_opportunity_stage
    UNION ALL
    SELECT 'fct_funnel_conversion', count(*), 6 FROM fct_funnel_conversion
    UNION ALL
    SELECT 'fct_stage_velocity', count(*), 7 FROM fct_stage_velocity
    UNION ALL
    SELECT 'fct_cohort_progression', count(*), 10 FROM fct_cohort_progression
    UNION ALL
    SELECT 'attribution_touches', count(*), 8 FROM attribution_touches
    UNION ALL
    SELECT 'fct_attribution', count(*), 5 FROM fct_attribution
    UNION ALL
    SELECT 'attribution_by_campaign', count(*), 5 FROM attribution_by_campaign
    UNION ALL
    SELECT 'fct_metric_values', count(*), 5 FROM fct_metric_values
    UNION ALL
    SELECT 'dim_metric_catalog', count(*), 9 FROM dim_metric_catalog
    UNION ALL
    SELECT 'team_amount_variants', count(*), 6 FROM team_amount_variants
    UNION ALL
    SELECT 'metric_reconciliation', count(*), 11 FROM metric_reconciliation
    UNION ALL
    SELECT 'source_freshness', count(*), 7 FROM source_freshness
)
SELECT * FROM results
