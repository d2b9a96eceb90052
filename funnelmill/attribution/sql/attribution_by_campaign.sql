-- uses: fct_attribution
SELECT
    attribution_model, segment, campaign,
    sum(attributed_amount::DECIMAL(18, 2))::DOUBLE AS attributed_amount,
    count(DISTINCT opp_id) AS opps
FROM (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_attribution)
GROUP BY attribution_model, segment, campaign
