WITH cells (source_column, key_value) AS (
    SELECT 'raw_hs_marketing_events.hs_contact_id', hs_contact_id FROM raw_hs_marketing_events
    UNION ALL SELECT 'raw_hs_marketing_events.campaign', campaign FROM raw_hs_marketing_events
    UNION ALL SELECT 'raw_sf_activities.owner_id', owner_id FROM raw_sf_activities
    UNION ALL SELECT 'raw_sf_opportunities.account_id', account_id FROM raw_sf_opportunities
)
SELECT
    source_column, key_value, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY source_column))::BIGINT AS total_rows
FROM cells
WHERE key_value != ''
GROUP BY source_column, key_value
QUALIFY estimated_rows * 100 > total_rows
