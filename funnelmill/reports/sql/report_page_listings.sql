-- uses: fct_funnel_conversion, fct_stage_velocity, metric_reconciliation, dim_metric_catalog
-- uses: source_freshness
WITH items (listing, label, value, first_by) AS (
    SELECT if(segment = 'All', 'overall_funnel', 'segment_funnel'), stage, leads_reaching, stage_order
    FROM fct_funnel_conversion WHERE segment IN ('All', 'Enterprise')
    UNION ALL
    SELECT 'velocity', segment || '/' || stage_name, median_days_in_stage, stage_num
    FROM fct_stage_velocity WHERE segment != 'All'
    UNION ALL
    SELECT
        if(metric_name = 'mql_volume', 'mql_variants', 'amount_variants'),
        variant_key, variant_value, -variant_value
    FROM metric_reconciliation
    UNION ALL
    SELECT DISTINCT 'canonical_amount', 'canonical', canonical_value, 0
    FROM metric_reconciliation WHERE metric_name = 'pipeline_created'
    UNION ALL
    SELECT 'catalog', metric_name, expected_window_value, kpi_number FROM dim_metric_catalog
    UNION ALL
    SELECT 'freshness', source_name, age_hours, -age_hours FROM source_freshness
)
SELECT
    listing,
    (row_number() OVER (PARTITION BY listing ORDER BY first_by NULLS LAST, label))::INT AS row_position,
    label, value::DOUBLE AS value
FROM items
