-- uses: lifecycle_events
SELECT
    hs_contact_id,
    bool_or(stage_order = 2) AS is_mql, min(entered_at) FILTER (stage_order = 2) AS mql_at,
    bool_or(stage_order = 3) AS reached_sal, min(entered_at) FILTER (stage_order = 3) AS sal_at,
    bool_or(stage_order = 4) AS reached_sql, min(entered_at) FILTER (stage_order = 4) AS sql_at,
    bool_or(stage_order = 5) AS reached_opp, min(entered_at) FILTER (stage_order = 5) AS opp_at
FROM lifecycle_events
GROUP BY hs_contact_id
