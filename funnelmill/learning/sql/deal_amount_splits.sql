-- uses: stg_opportunities, dim_accounts
SELECT
    opp_id, coalesce(segment, 'none') AS segment,
    if(has_null_amount, 'missing', if(o.created_date >= '2026-01-01', 'test', 'train'))
        AS wanted_split
FROM stg_opportunities o LEFT JOIN dim_accounts USING (account_id)
WHERE NOT o.is_test AND currency = 'USD' AND coalesce(opp_amount, 1) > 0
