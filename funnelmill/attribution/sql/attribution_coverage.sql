-- uses: fct_opportunities, attribution_touches
WITH judged AS (
    SELECT
        unnest([segment, 'All']) AS segment, opp_amount,
        CASE
            WHEN opp_id IN (SELECT opp_id FROM attribution_touches) THEN 'attributed'
            WHEN source_hs_contact_id IS NULL THEN 'no_contact'
            WHEN created_date IS NULL THEN 'no_created_date'
            WHEN source_hs_contact_id IN (SELECT hs_contact_id FROM raw_hs_marketing_events)
                THEN 'only_later_touches'
            ELSE 'no_touches'
        END AS status
    FROM fct_opportunities
    WHERE is_net_new
)
SELECT
    segment, status, count(*) AS opps, sum(opp_amount::DECIMAL(18, 2))::DOUBLE AS amount,
    amount / (sum(sum(opp_amount::DECIMAL(18, 2))) OVER (PARTITION BY segment))::DOUBLE
        AS amount_share
FROM judged
GROUP BY segment, status
