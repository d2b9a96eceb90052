-- uses: stg_opportunities, dim_accounts, dim_users
SELECT
    opp_id, account_id, a.segment, owner_id, role AS owner_role,
    is_active IS TRUE AS owner_is_active, is_orphaned, o.is_test, opp_amount,
    date_trunc('month', o.created_date)::DATE AS created_month,
    date_trunc('month', close_date)::DATE AS close_month,
    CASE
        WHEN o.is_test OR is_partner_sourced OR opp_amount IS NULL OR opp_amount <= 0 THEN false
        WHEN opp_type != 'New Business' OR currency != 'USD' OR opp_stage_num < 1 THEN false
        WHEN opp_type IS NOT NULL AND currency IS NOT NULL AND opp_stage_num IS NOT NULL THEN true
    END AS is_net_new
FROM stg_opportunities o
LEFT JOIN dim_accounts a USING (account_id)
LEFT JOIN dim_users ON user_id = owner_id
