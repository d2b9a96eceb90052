-- uses: stg_crosswalk
WITH
records AS (
    SELECT hs_contact_id, nullif(lower(trim(email, ' ')), '') AS address, sf_lead_id
    FROM raw_hs_contacts LEFT JOIN stg_crosswalk USING (hs_contact_id)
),
clues AS (
    SELECT
        hs_contact_id,
        (
            SELECT list(DISTINCT source_sf_lead_id) FROM raw_sf_opportunities
            WHERE source_hs_contact_id = r.hs_contact_id AND source_sf_lead_id != ''
        ) AS from_deals,
        (
            SELECT list(DISTINCT twin.sf_lead_id) FROM records twin
            WHERE twin.address = r.address AND twin.sf_lead_id IS NOT NULL
        ) AS from_emails
    FROM records r
    WHERE sf_lead_id IS NULL
)
SELECT
    hs_contact_id,
    CASE 1 WHEN len(from_deals) THEN from_deals[1] WHEN len(from_emails) THEN from_emails[1] END
        AS suggested_sf_lead_id,
    CASE 1 WHEN len(from_deals) THEN 'deal' WHEN len(from_emails) THEN 'email' END AS evidence
FROM clues
