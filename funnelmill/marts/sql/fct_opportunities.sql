-- uses: stg_opportunities, opportunities_enriched
SELECT
    opp_id, o.account_id, segment, o.owner_id, owner_role, opp_stage, opp_stage_num, o.opp_amount,
    currency, opp_type, lead_source, is_partner_sourced, is_renewal_or_expansion,
    is_net_new IS TRUE AS is_net_new, has_zero_or_null_amount, is_non_usd,
    created_date, created_month, close_date, close_month, is_won, is_closed,
    if(is_won, close_date - created_date, NULL)::BIGINT AS sales_cycle_days, source_hs_contact_id
FROM stg_opportunities o
JOIN opportunities_enriched USING (opp_id)
WHERE NOT o.is_test AND NOT has_null_amount
