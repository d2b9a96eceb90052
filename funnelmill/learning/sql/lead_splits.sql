-- uses: fct_leads
SELECT
    lead_id, (opp_at <= created_at + INTERVAL 60 DAYS) IS TRUE AS outcome,
    if(created_at < '2025-12-01', 'train', if(created_at < '2026-01-31', 'test', 'recent'))
        AS wanted_split,
    coalesce(max(new_score) FILTER (changed_at <= created_at + INTERVAL 7 DAYS), 0) AS peak
FROM fct_leads LEFT JOIN raw_hs_lead_score_history USING (hs_contact_id)
WHERE created_at IS NOT NULL GROUP BY ALL
