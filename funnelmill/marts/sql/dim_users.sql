SELECT
    user_id, full_name, email, role, coalesce(segment_canonical, 'SMB') AS segment, timezone,
    is_active IS TRUE AS is_active
FROM raw_sf_users u
LEFT JOIN raw_ref_segment_map m ON m.segment_raw = nullif(trim(u.segment_raw, ' '), '')
