WITH spellings (spelling, source) AS (
    VALUES
        ('outbound', 'Outbound'), ('cold outreach', 'Outbound'),
        ('partner', 'Partner'), ('channel', 'Partner'),
        ('event', 'Event'), ('trade show', 'Event'),
        ('referral', 'Referral'), ('word of mouth', 'Referral'),
        ('content', 'Content'), ('content download', 'Content'),
        ('paid', 'Paid'), ('paid ads', 'Paid'), ('ppc', 'Paid')
)
SELECT
    hs_contact_id, lower(c.email) AS email, account_name_freetext, lifecycle_stage_hs, hs_lead_score,
    coalesce(source, 'Inbound') AS lead_source, coalesce(segment_canonical, 'SMB') AS segment,
    country, created_at, is_internal IS TRUE AS is_internal, _synced_at AS synced_at
FROM raw_hs_contacts c
LEFT JOIN spellings ON spelling = lower(trim(lead_source_hs, ' '))
LEFT JOIN raw_ref_segment_map ON segment_raw = nullif(trim(segment_raw_hs, ' '), '')
QUALIFY row_number() OVER (PARTITION BY lower(c.email) ORDER BY created_at NULLS LAST, hs_contact_id) = 1
