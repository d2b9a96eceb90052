-- uses: fct_leads
SELECT
    lead_id AS mql_event_id, lead_id, segment, lead_source, mql_at,
    date_trunc('month', mql_at)::DATE AS cohort_month
FROM fct_leads
WHERE is_mql
