-- uses: fct_leads, fct_opportunities
SELECT
    lead_id, l.segment, date_trunc('month', mql_at)::DATE AS cohort_month,
    date_diff('month', mql_at, sal_at)::INT AS months_to_sal,
    date_diff('month', mql_at, sql_at)::INT AS months_to_sql,
    date_diff('month', mql_at, opp_at)::INT AS months_to_opportunity,
    if(l.is_won, date_diff('month', mql_at::DATE, close_date), NULL)::INT AS months_to_won
FROM fct_leads l
LEFT JOIN fct_opportunities USING (opp_id)
WHERE is_mql
