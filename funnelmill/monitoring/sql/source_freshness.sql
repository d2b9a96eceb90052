WITH loads (source_name, last_synced_at) AS (
    VALUES
        ('raw_sf_accounts', (SELECT max(_synced_at) FROM raw_sf_accounts)),
        ('raw_sf_users', (SELECT max(_synced_at) FROM raw_sf_users)),
        ('raw_sf_opportunities', (SELECT max(_synced_at) FROM raw_sf_opportunities)),
        (
            'raw_sf_opportunity_stage_history',
            (SELECT max(_synced_at) FROM raw_sf_opportunity_stage_history)
        ),
        ('raw_sf_activities', (SELECT max(_synced_at) FROM raw_sf_activities)),
        ('raw_hs_contacts', (SELECT max(_synced_at) FROM raw_hs_contacts)),
        ('raw_hs_marketing_events', (SELECT max(_synced_at) FROM raw_hs_marketing_events)),
        ('raw_hs_lead_score_history', (SELECT max(_synced_at) FROM raw_hs_lead_score_history))
)
SELECT
    *, TIMESTAMP '2026-04-01 12:00' AS as_of, date_diff('hour', last_synced_at, as_of) AS age_hours,
    12 AS sla_warn_hours, 24 AS sla_error_hours,
    if(age_hours > 24, 'Stale', if(age_hours > 12, 'Warn', 'Fresh')) AS freshness_status
FROM loads
