-- uses: fct_opportunities
WITH
lives AS (
    SELECT
        unnest([segment, 'All']) AS segment, is_closed,
        (if(is_closed, close_date, DATE '2026-04-01') - created_date)::BIGINT AS days
    FROM fct_opportunities
),
endings AS (
    SELECT segment, days AS duration_days, count(*) AS closed_deals
    FROM lives WHERE is_closed AND days >= 0 GROUP BY ALL
),
risks AS (
    SELECT e.segment, duration_days, count(*) AS at_risk, closed_deals
    FROM endings e JOIN lives l ON l.segment IS NOT DISTINCT FROM e.segment AND days >= duration_days
    GROUP BY ALL
)
SELECT
    *,
    product(1 - closed_deals / at_risk) OVER (PARTITION BY segment ORDER BY duration_days) AS share_open
FROM risks
