-- uses: attribution_touches
WITH weighted AS (
    SELECT
        *,
        CASE
            WHEN touch_count <= 2 THEN 1 / touch_count
            WHEN touch_rank IN (1, touch_count) THEN 0.4
            ELSE 0.2 / (touch_count - 2)
        END AS by_position,
        pow(0.5, epoch(max(event_at_utc) OVER (PARTITION BY opp_id) - event_at_utc) / 86400 / 7)
            AS decay
    FROM attribution_touches
),
shares AS (SELECT *, decay / sum(decay) OVER (PARTITION BY opp_id) AS by_decay FROM weighted)
SELECT
    unnest(['position_based', 'time_decay']) AS attribution_model, campaign,
    unnest([sum(opp_amount * by_position), sum(opp_amount * by_decay)]) AS attributed_amount
FROM shares
GROUP BY campaign
