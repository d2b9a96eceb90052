-- uses: fct_cohort_progression
SELECT
    left(cohort_month::VARCHAR, 7) AS cohort, months_since,
    max(cohort_size) OVER (PARTITION BY cohort_month) AS mql_cohort_size, pct_reached_opportunity,
    (row_number() OVER (ORDER BY cohort_month, months_since))::INT AS row_position
FROM fct_cohort_progression
WHERE segment = 'All'
