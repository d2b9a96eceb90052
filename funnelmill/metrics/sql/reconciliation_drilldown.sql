-- uses: deals_counted_by_team
WITH
governed AS (
    SELECT * REPLACE (unnest(['sales', 'marketing', 'finance', 'data_team']) AS variant_key)
    FROM deals_counted_by_team WHERE variant_key = 'canonical'
),
rival AS (SELECT * FROM deals_counted_by_team WHERE variant_key != 'canonical')
SELECT variant_key, opp_id, 'only_variant' AS side, amount::DOUBLE AS delta
FROM rival ANTI JOIN governed USING (variant_key, opp_id)
UNION ALL
SELECT variant_key, opp_id, 'only_canonical', (-amount)::DOUBLE
FROM governed ANTI JOIN rival USING (variant_key, opp_id)
