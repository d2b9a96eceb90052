SELECT
    day::DATE AS date_day, year(day) AS year, month(day) AS month,
    date_trunc('month', day)::DATE AS month_start, quarter(day) AS quarter,
    format('{}-Q{}', year(day), quarter(day)) AS fiscal_quarter
FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days (day)
