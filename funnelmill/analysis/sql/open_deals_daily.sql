-- uses: fct_opportunity_stage, fct_opportunities
SELECT
    day::DATE AS snapshot_date, s.segment, stage_num, count(*) AS open_opps,
    sum(opp_amount::DECIMAL(18, 2))::DOUBLE AS open_amount
FROM fct_opportunity_stage s
JOIN fct_opportunities USING (opp_id)
JOIN generate_series(DATE '2025-09-01', DATE '2026-03-31', INTERVAL 1 DAY) days (day)
    ON stage_entered_at <= day AND stage_exited_at > day
WHERE is_net_new
GROUP BY ALL
