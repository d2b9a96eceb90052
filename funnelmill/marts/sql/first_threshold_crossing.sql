SELECT hs_contact_id, min(changed_at) AS mql_at
FROM raw_hs_lead_score_history
WHERE new_score >= 50
GROUP BY hs_contact_id
