-- uses: fct_opportunities
SELECT segment, from_stage_num, to_stage_num, count(DISTINCT history_id)
FROM raw_sf_opportunity_stage_history JOIN fct_opportunities USING (opp_id)
WHERE from_stage_num BETWEEN 0 AND 4 AND to_stage_num BETWEEN 0 AND 6 GROUP BY ALL
