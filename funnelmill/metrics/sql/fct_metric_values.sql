-- uses: fct_leads, fct_opportunities, fct_funnel_conversion
WITH
leads AS (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_leads),
deals AS (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_opportunities),
created AS (
    SELECT segment, created_month, opp_amount::DECIMAL(18, 2) AS amount
    FROM deals
    WHERE is_net_new AND created_date BETWEEN '2025-09-01' AND '2026-03-31'
),
windowed (metric_name, segment, value) AS (
    SELECT 'mql_volume', segment, count(*)::DOUBLE FROM leads WHERE is_mql GROUP BY segment
    UNION ALL
    SELECT 'pipeline_created', segment, sum(amount)::DOUBLE FROM created GROUP BY segment
    UNION ALL
    SELECT 'win_rate', segment, ((20000 * count_if(is_won) + count(*)) // (2 * count(*))) / 10000
    FROM deals
    WHERE is_closed AND opp_amount >= 1000 AND close_date - created_date >= 7
    GROUP BY segment
    UNION ALL
    SELECT 'avg_sales_cycle_days', segment, median(sales_cycle_days)
    FROM deals WHERE sales_cycle_days IS NOT NULL GROUP BY segment
    UNION ALL
    SELECT
        'sla_compliance', segment, ((20000 * count_if(met_sla) + count(*)) // (2 * count(*))) / 10000
    FROM leads WHERE met_sla IS NOT NULL GROUP BY segment
    UNION ALL
    SELECT 'speed_to_lead_median_min', segment, median(response_minutes)
    FROM leads WHERE response_minutes IS NOT NULL GROUP BY segment
    UNION ALL
    SELECT
        ['mql_to_sal_rate', 'sal_to_sql_rate', 'sql_to_opp_rate'][stage_order - 1],
        segment, conversion_rate
    FROM fct_funnel_conversion WHERE stage_order IN (2, 3, 4)
    UNION ALL
    VALUES
        ('mql_volume', 'All', 0), ('pipeline_created', 'All', NULL), ('win_rate', 'All', NULL),
        ('avg_sales_cycle_days', 'All', NULL), ('sla_compliance', 'All', NULL),
        ('speed_to_lead_median_min', 'All', NULL)
)
SELECT
    metric_name, 'window' AS grain, DATE '2025-09-01' AS period_start, segment, max(value) AS value
FROM windowed GROUP BY metric_name, segment
UNION ALL
SELECT 'mql_volume', 'month', date_trunc('month', mql_at)::DATE, segment, count(*)
FROM leads WHERE is_mql GROUP BY ALL
UNION ALL
SELECT 'pipeline_created', 'month', created_month, segment, sum(amount)::DOUBLE
FROM created GROUP BY ALL
