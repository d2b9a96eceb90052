-- uses: metric_terms, metric_wording
WITH loads (system, times) AS (
    SELECT 'sf', list(DISTINCT _synced_at) FROM raw_sf_accounts
    UNION ALL SELECT 'sf', list(DISTINCT _synced_at) FROM raw_sf_users
    UNION ALL SELECT 'sf', list(DISTINCT _synced_at) FROM raw_sf_opportunities
    UNION ALL SELECT 'sf', list(DISTINCT _synced_at) FROM raw_sf_opportunity_stage_history
    UNION ALL SELECT 'sf', list(DISTINCT _synced_at) FROM raw_sf_activities
    UNION ALL SELECT 'hs', list(DISTINCT _synced_at) FROM raw_hs_contacts
    UNION ALL SELECT 'hs', list(DISTINCT _synced_at) FROM raw_hs_marketing_events
    UNION ALL SELECT 'hs', list(DISTINCT _synced_at) FROM raw_hs_lead_score_history
), judged AS (
    SELECT
        metric_name, owner, freshness_sla,
        CASE metric_name
            WHEN 'mql_volume' THEN TIMESTAMP '2026-04-01 10:30:00'
            WHEN 'pipeline_created' THEN TIMESTAMP '2026-04-01 09:30:00'
            ELSE TIMESTAMP '2026-04-01 12:00:00'
        END AS due_at,
        times
    FROM metric_terms
    JOIN loads ON metric_name = 'mql_to_sal_rate' OR (system = 'hs') = (metric_name = 'mql_volume')
), latest AS (
    SELECT *, list_max([moment FOR moment IN times IF moment <= due_at]) AS loaded_at FROM judged
)
SELECT
    metric_name, owner, string_split(rules, '|') AS filters, freshness_sla, due_at,
    CASE WHEN count(loaded_at) = count(*) THEN min(loaded_at) END AS data_as_of,
    count(*) FILTER (
        loaded_at IS NULL OR loaded_at < due_at - to_hours(if(freshness_sla = 'Weekly', 168, 24))
    )::INT AS late_sources,
    late_sources = 0 AS sla_met
FROM latest
JOIN metric_wording USING (metric_name)
GROUP BY metric_name, owner, rules, freshness_sla, due_at
