-- uses: cohort_offsets
WITH segmented AS (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM cohort_offsets)
SELECT
    cohort_month, segment, months_since, count(*) AS cohort_size,
    count(*) FILTER (months_to_sal <= months_since) AS reached_sal,
    count(*) FILTER (months_to_sql <= months_since) AS reached_sql,
    count(*) FILTER (months_to_opportunity <= months_since) AS reached_opportunity,
    count(*) FILTER (months_to_won <= months_since) AS reached_won,
    ((20000 * reached_opportunity + cohort_size) // (2 * cohort_size)) / 10000
        AS pct_reached_opportunity,
    ((20000 * reached_won + cohort_size) // (2 * cohort_size)) / 10000 AS pct_reached_won
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS months_since FROM segmented)
WHERE cohort_month + to_months(months_since) <= DATE '2026-04-01'
GROUP BY cohort_month, segment, months_since
