-- uses: fct_mqls
WITH known AS (
    SELECT
        day::DATE AS report_date, hs_contact_id,
        date_trunc('month', min(changed_at))::DATE AS cohort_month
    FROM raw_hs_lead_score_history
    JOIN generate_series(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 MONTH) reports (day)
        ON _synced_at < day + INTERVAL 12 HOURS
    WHERE new_score >= 50 AND hs_contact_id IN (SELECT lead_id FROM fct_mqls)
    GROUP BY day, hs_contact_id
),
today AS (SELECT cohort_month, count(*) AS mqls FROM fct_mqls GROUP BY cohort_month)
SELECT
    report_date, cohort_month, count(*) AS mqls_reported, coalesce(max(mqls), 0) AS mqls_final,
    mqls_final - mqls_reported AS restated_by
FROM known LEFT JOIN today USING (cohort_month)
GROUP BY report_date, cohort_month
