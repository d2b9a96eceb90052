WITH governed (metric_name, kpi_number, period_grain, owner) AS (
    VALUES
        ('mql_volume', 1, 'daily', 'Marketing Ops'),
        ('mql_to_sal_rate', 2, 'monthly', 'RevOps'),
        ('speed_to_lead_median_min', 3, 'daily', 'RevOps'),
        ('sal_to_sql_rate', 4, 'monthly', 'RevOps'),
        ('pipeline_created', 5, 'weekly', 'Sales Ops'),
        ('sql_to_opp_rate', 5, 'monthly', 'RevOps'),
        ('win_rate', 7, 'quarterly', 'Sales Ops'),
        ('avg_sales_cycle_days', 8, 'quarterly', 'Sales Ops'),
        ('sla_compliance', 9, 'weekly', 'RevOps')
)
SELECT
    *,
    CASE metric_name
        WHEN 'mql_volume' THEN 'Daily by 6:30am ET'
        WHEN 'pipeline_created' THEN 'Daily by 5:30am ET'
        WHEN 'avg_sales_cycle_days' THEN 'Weekly'
        ELSE 'Daily'
    END AS freshness_sla
FROM governed
