-- uses: stg_opportunities
WITH steps AS (
    SELECT
        opp_id, to_stage_num, lead(history_id) OVER trail IS NULL AS is_last,
        row_number() OVER trail > 1
            AND from_stage_num IS DISTINCT FROM lag(to_stage_num) OVER trail AS is_break
    FROM (SELECT DISTINCT * FROM raw_sf_opportunity_stage_history)
    WINDOW trail AS (PARTITION BY opp_id ORDER BY changed_at, history_id)
)
SELECT
    opp_id, count(is_last) AS changes, count(*) FILTER (is_break) AS chain_breaks,
    max(to_stage_num) FILTER (is_last) AS last_stage_num,
    CASE
        WHEN changes = 0 THEN 'missing'
        WHEN chain_breaks > 0 THEN 'broken'
        WHEN last_stage_num IS DISTINCT FROM opp_stage_num THEN 'out_of_date'
        ELSE 'complete'
    END AS status
FROM stg_opportunities LEFT JOIN steps USING (opp_id)
GROUP BY opp_id, opp_stage_num
