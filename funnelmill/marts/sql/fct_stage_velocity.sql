-- uses: fct_opportunity_stage
SELECT
    segment, stage_num, stage_name, count(*) AS spell_count,
    round(median(days_in_stage), 1) AS median_days_in_stage,
    ((20 * sum(days_in_stage) + count(*)) // (2 * count(*))) / 10 AS avg_days_in_stage,
    round(quantile_cont(days_in_stage, 0.9), 1) AS p90_days_in_stage
FROM (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_opportunity_stage)
GROUP BY segment, stage_num, stage_name
