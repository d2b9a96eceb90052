-- uses: stg_opportunities, stg_contacts, stg_crosswalk, fct_opportunities
WITH counted (variant_key, opp_id, opp_amount, day) AS (
    SELECT 'sales', opp_id, opp_amount::DOUBLE, created_date
    FROM raw_sf_opportunities WHERE is_test IS NOT TRUE
    UNION ALL
    SELECT 'marketing', opp_id, opp_amount, created_date
    FROM stg_opportunities
    WHERE NOT is_test
        AND lead_source IN ('Inbound', 'Event', 'Content', 'Paid')
        AND source_hs_contact_id IN (SELECT hs_contact_id FROM stg_contacts WHERE hs_lead_score >= 40)
    UNION ALL
    SELECT 'finance', opp_id, opp_amount, close_date FROM stg_opportunities WHERE NOT is_test
    UNION ALL
    SELECT 'data_team', opp_id, opp_amount, created_date
    FROM fct_opportunities
    WHERE is_net_new
        AND source_hs_contact_id IN (SELECT hs_contact_id FROM stg_crosswalk WHERE NOT is_unmatched)
    UNION ALL
    SELECT 'canonical', opp_id, opp_amount, created_date FROM fct_opportunities WHERE is_net_new
)
SELECT variant_key, opp_id, opp_amount::DECIMAL(18, 2) AS amount
FROM counted
WHERE day BETWEEN '2025-09-01' AND '2026-03-31' AND opp_amount IS NOT NULL
