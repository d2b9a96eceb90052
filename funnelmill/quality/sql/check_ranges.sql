-- uses: fct_opportunity_stage, fct_stage_velocity, fct_funnel_conversion, fct_cohort_progression
WITH results (check_name, rows_checked, violations, min_value, max_value) AS (
    SELECT
        'fct_opportunity_stage.days_in_stage', count(*),
        count(*) FILTER (days_in_stage < 0),
        min(days_in_stage)::DOUBLE, max(days_in_stage)::DOUBLE
    FROM fct_opportunity_stage
    UNION ALL
    SELECT
        'fct_stage_velocity.median_days_in_stage', count(*),
        count(*) FILTER (median_days_in_stage < 0),
        min(median_days_in_stage)::DOUBLE, max(median_days_in_stage)::DOUBLE
    FROM fct_stage_velocity
    UNION ALL
    SELECT
        'fct_funnel_conversion.conversion_rate', count(*),
        count(*) FILTER (conversion_rate NOT BETWEEN 0 AND 1),
        min(conversion_rate)::DOUBLE, max(conversion_rate)::DOUBLE
    FROM fct_funnel_conversion
    UNION ALL
    SELECT
        'fct_cohort_progression.pct_reached_opportunity', count(*),
        count(*) FILTER (pct_reached_opportunity NOT BETWEEN 0 AND 1),
        min(pct_reached_opportunity)::DOUBLE, max(pct_reached_opportunity)::DOUBLE
    FROM fct_cohort_progression
    UNION ALL
    SELECT
        'fct_funnel_conversion.leads_reaching', count(*),
        count(*) FILTER (leads_reaching > prior_stage_count),
        min(leads_reaching)::DOUBLE, max(leads_reaching)::DOUBLE
    FROM fct_funnel_conversion
)
SELECT * FROM results
