-- uses: fct_leads, fct_opportunities
WITH
leads AS (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_leads WHERE is_mql),
deals AS (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_opportunities),
fractions (metric_name, grain, day, segment, hit, chance) AS (
    SELECT 'mql_to_sal_rate', 'month', mql_at::DATE, segment, reached_sal, true FROM leads
    UNION ALL
    SELECT 'sal_to_sql_rate', 'month', mql_at::DATE, segment, reached_sql, reached_sal FROM leads
    UNION ALL
    SELECT 'sql_to_opp_rate', 'month', mql_at::DATE, segment, reached_opp, reached_sql FROM leads
    UNION ALL
    SELECT 'sla_compliance', 'week', mql_at::DATE, segment, met_sla, true
    FROM leads WHERE met_sla IS NOT NULL
    UNION ALL
    SELECT 'win_rate', 'quarter', close_date, segment, is_won, true
    FROM deals WHERE is_closed AND opp_amount >= 1000 AND close_date - created_date >= 7
),
trends (metric_name, grain, period_start, segment, value) AS (
    SELECT
        metric_name, grain, date_trunc(grain, day)::DATE, segment,
        ((20000 * count_if(hit) + count_if(chance)) // nullif(2 * count_if(chance), 0)) / 10000
    FROM fractions GROUP BY ALL
    UNION ALL
    SELECT 'mql_volume', 'day', mql_at::DATE, segment, count(*) FROM leads GROUP BY ALL
    UNION ALL
    SELECT 'speed_to_lead_median_min', 'day', mql_at::DATE, segment, median(response_minutes)
    FROM leads GROUP BY ALL
    UNION ALL
    SELECT
        'pipeline_created', 'week', date_trunc('week', created_date)::DATE, segment,
        sum(opp_amount::DECIMAL(18, 2))::DOUBLE
    FROM deals WHERE is_net_new GROUP BY ALL
    UNION ALL
    SELECT
        'avg_sales_cycle_days', 'quarter', date_trunc('quarter', close_date)::DATE, segment,
        median(sales_cycle_days)
    FROM deals GROUP BY ALL
)
SELECT * FROM trends WHERE period_start IS NOT NULL AND value IS NOT NULL
