SELECT * REPLACE (nullif(sf_lead_id, '') AS sf_lead_id), coalesce(sf_lead_id, '') = '' AS is_unmatched
FROM raw_ref_id_crosswalk
