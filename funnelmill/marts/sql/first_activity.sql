-- uses: activities_utc
SELECT DISTINCT ON (lead_id) lead_id, owner_id, activity_at_utc AS first_activity_at_utc
FROM activities_utc
ORDER BY lead_id, activity_at_utc NULLS LAST, activity_id
