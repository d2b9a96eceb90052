-- uses: dim_users, fct_leads, first_activity, fct_opportunities
WITH
answered AS (
    SELECT
        owner_id AS user_id, count(*) AS leads, count_if(met_sla) / count(*) AS sla_rate,
        median(response_minutes) AS median_response_minutes
    FROM fct_leads JOIN first_activity a ON a.lead_id = sf_lead_id
    WHERE response_minutes IS NOT NULL
    GROUP BY owner_id
),
owned AS (
    SELECT
        owner_id AS user_id, count(*) AS opps, count(*) FILTER (is_won) AS wins,
        sum(opp_amount::DECIMAL(18, 2)) FILTER (is_net_new) AS amount
    FROM fct_opportunities
    GROUP BY owner_id
)
SELECT
    user_id, role, is_active, coalesce(leads, 0) AS leads_answered, sla_rate, median_response_minutes,
    coalesce(opps, 0) AS opps_owned, coalesce(wins, 0) AS opps_won,
    coalesce(amount, 0)::DOUBLE AS net_new_amount,
    (rank() OVER (PARTITION BY role ORDER BY coalesce(amount, 0) DESC))::INT AS rank_in_role
FROM dim_users
LEFT JOIN answered USING (user_id)
LEFT JOIN owned USING (user_id)
