-- uses: attribution_by_campaign
SELECT
    segment, campaign,
    max(attributed_amount) FILTER (attribution_model = 'first_touch') AS first_touch_amount,
    max(attributed_amount) FILTER (attribution_model = 'last_touch') AS last_touch_amount,
    max(attributed_amount) FILTER (attribution_model = 'linear') AS linear_amount,
    max(opps) AS opps,
    (row_number() OVER (PARTITION BY segment ORDER BY linear_amount DESC, campaign NULLS LAST))::INT
        AS campaign_rank
FROM attribution_by_campaign
GROUP BY segment, campaign
