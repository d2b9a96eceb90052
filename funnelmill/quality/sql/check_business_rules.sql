-- uses: fct_opportunities, fct_cohort_progression, fct_mqls, fct_leads, metric_reconciliation
-- uses: source_freshness
SELECT
    'net_new_definition' AS check_name, count(*) AS rows_checked,
    count(*) FILTER (is_net_new AND NOT (
        opp_type = 'New Business' AND currency = 'USD' AND opp_amount > 0 AND opp_stage_num >= 1
        AND NOT is_partner_sourced
    )) AS violations
FROM fct_opportunities
UNION ALL
SELECT 'cohort_monotonic', count(*), count(*) FILTER (a.reached_opportunity < b.reached_opportunity)
FROM fct_cohort_progression a
LEFT JOIN fct_cohort_progression b
    ON a.cohort_month = b.cohort_month AND a.segment = b.segment AND a.months_since = b.months_since + 1
UNION ALL
SELECT 'mql_threshold', count(*), count(*) FILTER (hs_lead_score < 50)
FROM fct_mqls LEFT JOIN fct_leads USING (lead_id)
UNION ALL
SELECT 'test_opportunities', count(*), count(*) FILTER (is_test)
FROM fct_opportunities LEFT JOIN raw_sf_opportunities USING (opp_id)
UNION ALL
SELECT 'internal_leads', count(*), count(*) FILTER (is_internal)
FROM fct_leads LEFT JOIN raw_hs_contacts USING (hs_contact_id)
UNION ALL
SELECT 'gaps_explained', count(*), count(*) FILTER (variant_key != 'canonical' AND abs_delta IS NULL)
FROM metric_reconciliation
UNION ALL
SELECT 'source_recency', count(*), count(*) FILTER (age_hours > 24) FROM source_freshness
