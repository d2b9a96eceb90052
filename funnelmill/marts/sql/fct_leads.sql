-- uses: leads_unified, lead_milestones, fct_opportunities, first_activity
WITH chosen_deals AS (
    SELECT DISTINCT ON (source_hs_contact_id)
        source_hs_contact_id AS hs_contact_id, opp_id, is_won AS won, is_closed AS closed
    FROM fct_opportunities
    ORDER BY source_hs_contact_id, NOT is_won, is_closed AND NOT is_won, opp_id
)
SELECT
    l.lead_id, hs_contact_id, sf_lead_id, is_crosswalk_matched, segment, lead_source, hs_lead_score,
    created_at,
    is_mql IS TRUE AS is_mql, mql_at, reached_sal IS TRUE AS reached_sal, sal_at,
    reached_sql IS TRUE AS reached_sql, sql_at, reached_opp IS TRUE AS reached_opp, opp_at,
    opp_id, won IS TRUE AS is_won, closed IS TRUE AS is_closed, first_activity_at_utc,
    date_sub('minute', date_trunc('minute', mql_at), date_trunc('minute', first_activity_at_utc))
        AS response_minutes,
    if(
        first_activity_at_utc IS NULL,
        NULL,
        (response_minutes <= MAP {'SMB': 5, 'Mid-Market': 15, 'Enterprise': 60}[segment]) IS TRUE
    ) AS met_sla,
    ['Closed Won', 'Closed Lost', 'Opportunity', 'SQL', 'SAL', 'MQL', 'New'][list_position(
        [won, closed, opp_at NOTNULL, sql_at NOTNULL, sal_at NOTNULL, mql_at NOTNULL, true], true
    )] AS lifecycle_stage
FROM leads_unified l
LEFT JOIN lead_milestones USING (hs_contact_id)
LEFT JOIN chosen_deals USING (hs_contact_id)
LEFT JOIN first_activity a ON a.lead_id = sf_lead_id
WHERE NOT is_internal
