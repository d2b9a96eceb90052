SELECT
    opp_id, account_id, nullif(owner_id, '') AS owner_id, opp_name, opp_stage, opp_stage_num,
    opp_amount::DOUBLE AS opp_amount, currency, opp_type, nullif(lead_source, '') AS lead_source,
    is_partner_sourced IS TRUE AS is_partner_sourced, created_date, close_date,
    is_won IS TRUE AS is_won, is_closed IS TRUE AS is_closed, is_test IS TRUE AS is_test,
    nullif(source_hs_contact_id, '') AS source_hs_contact_id,
    nullif(source_sf_lead_id, '') AS source_sf_lead_id,
    opp_type != 'New Business' AS is_renewal_or_expansion,
    coalesce(owner_id, '') = '' AS is_orphaned,
    opp_amount IS NULL AS has_null_amount,
    coalesce(opp_amount, 0) = 0 AS has_zero_or_null_amount,
    currency != 'USD' AS is_non_usd,
    _synced_at AS synced_at
FROM raw_sf_opportunities
WHERE opp_id IN (
    SELECT min(opp_id) FROM raw_sf_opportunities GROUP BY account_id, opp_name, created_date
)
