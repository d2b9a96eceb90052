-- uses: activities_utc, stg_crosswalk
WITH logged (hs_contact_id, kind, source_id, occurred_at, detail) AS (
    SELECT hs_contact_id, 'touch', event_id, event_at_utc, campaign FROM raw_hs_marketing_events
    UNION
    SELECT hs_contact_id, 'score', score_event_id, changed_at, new_score::VARCHAR
    FROM raw_hs_lead_score_history
    UNION
    SELECT hs_contact_id, 'lifecycle', lifecycle_stage, entered_at, NULL FROM raw_hs_lifecycle_history
    UNION
    SELECT hs_contact_id, 'activity', activity_id, activity_at_utc, activity_type
    FROM activities_utc JOIN stg_crosswalk ON sf_lead_id = lead_id
)
SELECT
    hs_contact_id,
    row_number() OVER (PARTITION BY hs_contact_id ORDER BY occurred_at, kind, source_id) AS event_number,
    kind, source_id, occurred_at, detail
FROM logged
WHERE hs_contact_id != '' AND occurred_at IS NOT NULL
