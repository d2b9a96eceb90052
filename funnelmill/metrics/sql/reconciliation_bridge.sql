-- uses: stg_opportunities
WITH
steps (step_order, step) AS (
    VALUES
        (1, 'duplicate'), (2, 'not_new_business'), (3, 'partner_sourced'), (4, 'no_positive_amount'),
        (5, 'non_usd'), (6, 'before_stage_1'), (7, 'canonical')
),
placed AS (
    SELECT
        opp_id, opp_amount,
        CASE
            WHEN opp_id NOT IN (SELECT opp_id FROM stg_opportunities) THEN 1
            WHEN opp_type IS DISTINCT FROM 'New Business' THEN 2
            WHEN is_partner_sourced THEN 3
            WHEN coalesce(opp_amount, 0) <= 0 THEN 4
            WHEN currency IS DISTINCT FROM 'USD' THEN 5
            WHEN coalesce(opp_stage_num, 0) < 1 THEN 6
            ELSE 7
        END AS step_order
    FROM raw_sf_opportunities
    WHERE is_test IS NOT TRUE AND created_date BETWEEN '2025-09-01' AND '2026-03-31'
)
SELECT
    step_order, step, count(opp_id) AS opps, coalesce(sum(opp_amount), 0)::DOUBLE AS amount,
    (sum(coalesce(sum(opp_amount), 0)) OVER (ORDER BY step_order DESC))::DOUBLE AS amount_before
FROM steps LEFT JOIN placed USING (step_order)
GROUP BY step_order, step
