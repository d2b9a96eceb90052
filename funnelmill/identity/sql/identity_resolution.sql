WITH RECURSIVE
identifiers AS (
    SELECT
        hs_contact_id,
        unnest(['email ' || nullif(lower(trim(email, ' ')), ''), 'lead ' || nullif(sf_lead_id, '')])
            AS identifier
    FROM raw_hs_contacts LEFT JOIN raw_ref_id_crosswalk USING (hs_contact_id)
),
links AS (
    SELECT DISTINCT a.hs_contact_id AS one, b.hs_contact_id AS other
    FROM identifiers a JOIN identifiers b USING (identifier)
),
reachable (origin, hs_contact_id) AS (
    SELECT hs_contact_id, hs_contact_id FROM raw_hs_contacts
    UNION
    SELECT origin, other FROM reachable JOIN links ON one = hs_contact_id
)
SELECT
    origin AS hs_contact_id,
    first(c.hs_contact_id ORDER BY created_at NULLS LAST, c.hs_contact_id) AS person_id,
    count(*) AS person_size
FROM reachable JOIN raw_hs_contacts c USING (hs_contact_id)
GROUP BY origin
