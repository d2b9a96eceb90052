-- uses: stg_contacts, stg_crosswalk
SELECT
    hs_contact_id AS lead_id, hs_contact_id, sf_lead_id, is_unmatched IS FALSE AS is_crosswalk_matched,
    email, account_name_freetext, segment, lead_source, hs_lead_score, lifecycle_stage_hs, country,
    created_at, is_internal
FROM stg_contacts
LEFT JOIN stg_crosswalk USING (hs_contact_id)
