WITH
contacts AS (
    SELECT
        count(*) AS raw_hs_contacts,
        count(*) FILTER (hs_lead_score >= 50) AS score_50,
        count(*) FILTER (hs_lead_score >= 40) AS score_40,
        score_40 / nullif(score_50, 0) - 1 AS score_uplift
    FROM raw_hs_contacts
),
deals AS (
    SELECT
        count(*) AS raw_sf_opportunities,
        count(*) FILTER (source_hs_contact_id != '') AS funnel_opps,
        count(*) FILTER (opp_type IN ('Renewal', 'Expansion')) AS renewal_opps,
        count(*) FILTER (is_closed) AS closed_opps,
        count(*) FILTER (is_closed AND is_won) AS won_opps,
        if(closed_opps = 0, 0, won_opps / closed_opps) AS win_rate
    FROM raw_sf_opportunities
)
SELECT * FROM contacts UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL SELECT * FROM deals UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL SELECT 'raw_sf_accounts', count(*) FROM raw_sf_accounts
UNION ALL SELECT 'raw_sf_users', count(*) FROM raw_sf_users
UNION ALL SELECT 'raw_sf_opportunity_stage_history', count(*) FROM raw_sf_opportunity_stage_history
UNION ALL SELECT 'raw_sf_activities', count(*) FROM raw_sf_activities
UNION ALL SELECT 'raw_hs_marketing_events', count(*) FROM raw_hs_marketing_events
UNION ALL SELECT 'raw_hs_lead_score_history', count(*) FROM raw_hs_lead_score_history
UNION ALL SELECT 'raw_hs_lifecycle_history', count(*) FROM raw_hs_lifecycle_history
UNION ALL SELECT 'raw_ref_id_crosswalk', count(*) FROM raw_ref_id_crosswalk
UNION ALL SELECT 'raw_ref_segment_map', count(*) FROM raw_ref_segment_map
