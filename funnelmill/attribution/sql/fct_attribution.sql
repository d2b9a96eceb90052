-- uses: attribution_touches
WITH campaigns AS (
    SELECT
        opp_id, segment, campaign, opp_amount, touch_count, count(*) AS touches,
        min(touch_rank) = 1 AS opens, max(touch_rank) = touch_count AS closes
    FROM attribution_touches
    GROUP BY opp_id, segment, campaign, opp_amount, touch_count
)
SELECT
    opp_id, segment, unnest(['first_touch', 'last_touch', 'linear']) AS attribution_model, campaign,
    unnest([
        if(opens, opp_amount, 0),
        if(closes, opp_amount, 0),
        ((2 * round(opp_amount * 100)::HUGEINT * touches + touch_count) // (2 * touch_count)) / 100
    ]) AS attributed_amount
FROM campaigns
