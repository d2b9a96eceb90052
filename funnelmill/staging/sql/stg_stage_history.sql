SELECT * EXCLUDE (_synced_at), changed_at > _synced_at AS is_late_arriving, _synced_at AS synced_at
FROM raw_sf_opportunity_stage_history
