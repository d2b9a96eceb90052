-- uses: stg_opportunities, stg_contacts, dim_users, activities_utc
WITH
deals AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (opp_id NOT IN (SELECT opp_id FROM stg_opportunities)) AS duplicate_opportunity,
        count(*) FILTER (coalesce(owner_id, '') = '') AS blank_owner,
        count(*) FILTER (owner_id IN (SELECT user_id FROM dim_users WHERE NOT is_active))
            AS inactive_owner,
        count(*) FILTER (opp_amount IS NULL) AS null_amount,
        count(*) FILTER (opp_amount = 0) AS zero_amount,
        count(*) FILTER (currency != 'USD') AS non_usd,
        count(*) FILTER (is_test) AS test_opportunity,
        count(*) FILTER (
            is_closed AND opp_id NOT IN (SELECT opp_id FROM raw_sf_opportunity_stage_history)
        ) AS missing_history
    FROM raw_sf_opportunities
),
contacts AS (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (hs_contact_id NOT IN (SELECT hs_contact_id FROM stg_contacts))
            AS duplicate_contact,
        count(*) FILTER (is_internal) AS internal_contact,
        count(*) FILTER (hs_contact_id IN (
            SELECT hs_contact_id FROM raw_hs_lead_score_history
            GROUP BY hs_contact_id HAVING max(new_score) BETWEEN 40 AND 49
        )) AS threshold_drift
    FROM raw_hs_contacts
)
SELECT defect, rows_checked, rows_affected
FROM deals UNPIVOT (rows_affected FOR defect IN (COLUMNS(* EXCLUDE (rows_checked))))
UNION ALL
SELECT defect, rows_checked, rows_affected
FROM contacts UNPIVOT (rows_affected FOR defect IN (COLUMNS(* EXCLUDE (rows_checked))))
UNION ALL
SELECT 'unresolved_segment', count(*), count(*) - count(segment_canonical)
FROM raw_sf_accounts a
LEFT JOIN raw_ref_segment_map m ON m.segment_raw = nullif(trim(a.segment_raw, ' '), '')
UNION ALL
SELECT 'late_history', count(*), count(*) FILTER (changed_at > _synced_at)
FROM raw_sf_opportunity_stage_history
UNION ALL
SELECT 'no_utc_time', count(*), count(*) - count(activity_at_utc) FROM activities_utc
UNION ALL
SELECT 'broken_crosswalk', count(*), count(*) FILTER (coalesce(sf_lead_id, '') = '')
FROM raw_ref_id_crosswalk
