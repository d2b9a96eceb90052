-- uses: fct_opportunities
WITH deals AS (
    SELECT
        unnest([segment, 'All']) AS segment, opp_amount::DECIMAL(18, 2) AS amount, is_won,
        created_month AS came,
        if(is_won OR is_closed, greatest(close_month, created_month), DATE '9999-01-01') AS went
    FROM fct_opportunities
    WHERE is_net_new
)
SELECT
    day::DATE AS month, segment,
    sum(if(came < day AND went >= day, amount, 0))::DOUBLE AS opening_amount,
    sum(if(came = day, amount, 0))::DOUBLE AS created_amount,
    sum(if(went = day AND is_won, amount, 0))::DOUBLE AS won_amount,
    sum(if(went = day AND NOT is_won, amount, 0))::DOUBLE AS lost_amount,
    sum(if(went > day, amount, 0))::DOUBLE AS closing_amount
FROM deals
JOIN generate_series(DATE '2000-01-01', DATE '2026-03-01', INTERVAL 1 MONTH) months (day)
    ON came <= day
GROUP BY day, segment
