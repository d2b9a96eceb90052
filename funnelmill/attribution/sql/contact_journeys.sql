-- uses: fct_opportunities
SELECT list(campaign ORDER BY event_at_utc, event_id), day IS NOT NULL
FROM (SELECT DISTINCT * FROM raw_hs_marketing_events WHERE hs_contact_id != '')
LEFT JOIN (
    SELECT source_hs_contact_id AS hs_contact_id, min(created_date) AS day
    FROM fct_opportunities WHERE is_net_new GROUP BY ALL
) USING (hs_contact_id)
WHERE day IS NULL OR event_at_utc < day
GROUP BY hs_contact_id, day
