-- uses: fct_opportunities, fct_stage_velocity
WITH last_changes AS (
    SELECT opp_id, max(changed_at) AS last_changed_at
    FROM raw_sf_opportunity_stage_history GROUP BY opp_id
)
SELECT
    opp_id, owner_id, o.segment, opp_stage_num, opp_amount, last_changed_at,
    (DATE '2026-04-01' - last_changed_at::DATE)::BIGINT AS days_idle, p90_days_in_stage AS limit_days
FROM fct_opportunities o
JOIN last_changes USING (opp_id)
JOIN fct_stage_velocity v ON v.segment = coalesce(o.segment, 'All') AND stage_num = opp_stage_num
WHERE NOT is_closed AND days_idle > limit_days
