WITH scores AS (
    SELECT
        hs_contact_id, changed_at, arg_max(new_score, score_event_id) AS score,
        max(max(new_score)) OVER (PARTITION BY hs_contact_id ORDER BY changed_at) AS peak
    FROM raw_hs_lead_score_history
    WHERE new_score IS NOT NULL
    GROUP BY hs_contact_id, changed_at
)
SELECT DISTINCT
    event_id, t.hs_contact_id, event_at_utc, campaign, score AS score_at_touch,
    changed_at AS score_changed_at, (peak >= 50) IS TRUE AS was_mql
FROM raw_hs_marketing_events t
ASOF LEFT JOIN scores s ON t.hs_contact_id = s.hs_contact_id AND event_at_utc >= changed_at
