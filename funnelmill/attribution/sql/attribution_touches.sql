-- uses: fct_opportunities
SELECT
    opp_id, segment, opp_amount, event_id, campaign, event_at_utc,
    row_number() OVER (journey ORDER BY event_at_utc, event_id) AS touch_rank,
    count(*) OVER journey AS touch_count
FROM fct_opportunities
JOIN raw_hs_marketing_events ON hs_contact_id = source_hs_contact_id
WHERE is_net_new AND event_at_utc::DATE < created_date
WINDOW journey AS (PARTITION BY opp_id)
