WITH zones AS (
    SELECT user_id AS owner_id, timezone AS zone_name
    FROM raw_sf_users
    WHERE timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' OR name = 'UTC')
)
SELECT
    activity_id, lead_id, owner_id, activity_type, activity_at AS activity_at_local,
    (activity_at AT TIME ZONE zone_name) AT TIME ZONE 'UTC' AS activity_at_utc
FROM raw_sf_activities
LEFT JOIN zones USING (owner_id)
