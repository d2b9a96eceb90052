-- uses: fct_mqls
WITH
passings AS (
    SELECT
        segment, mql_at, sal.passed_at AS sal_at, qualified.passed_at AS sql_at,
        deal.passed_at AS opp_at
    FROM fct_mqls,
        LATERAL (
            SELECT min(entered_at) AS passed_at FROM raw_hs_lifecycle_history
            WHERE hs_contact_id = lead_id AND lifecycle_stage = 'SAL' AND entered_at >= mql_at
        ) sal,
        LATERAL (
            SELECT min(entered_at) AS passed_at FROM raw_hs_lifecycle_history
            WHERE hs_contact_id = lead_id AND lifecycle_stage = 'SQL' AND entered_at >= sal.passed_at
        ) qualified,
        LATERAL (
            SELECT min(entered_at) AS passed_at FROM raw_hs_lifecycle_history
            WHERE hs_contact_id = lead_id AND lifecycle_stage = 'Opportunity'
                AND entered_at >= qualified.passed_at
        ) deal
),
segmented AS (
    SELECT unnest([segment, 'All']) AS segment, [mql_at, sal_at, sql_at, opp_at] AS times FROM passings
    UNION ALL
    SELECT 'All', []
)
SELECT
    segment, ['MQL', 'SAL', 'SQL', 'Opportunity'][stage_order] AS stage, stage_order,
    count(times[stage_order]) AS leads,
    median(epoch_us(times[stage_order]) - epoch_us(times[stage_order - 1])) / 3600e6 AS median_hours
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_order FROM segmented)
GROUP BY segment, stage_order
