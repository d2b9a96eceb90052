WITH
loaded (source_name, load_date, id) AS (
    SELECT 'raw_sf_opportunity_stage_history', _synced_at::DATE, history_id
    FROM raw_sf_opportunity_stage_history
    UNION ALL
    SELECT 'raw_sf_activities', _synced_at::DATE, activity_id FROM raw_sf_activities
    UNION ALL
    SELECT 'raw_hs_marketing_events', _synced_at::DATE, event_id FROM raw_hs_marketing_events
    UNION ALL
    SELECT 'raw_hs_lead_score_history', _synced_at::DATE, score_event_id
    FROM raw_hs_lead_score_history
    UNION ALL
    SELECT
        unnest([
            'raw_sf_opportunity_stage_history', 'raw_sf_activities',
            'raw_hs_marketing_events', 'raw_hs_lead_score_history'
        ]),
        day::DATE, NULL
    FROM generate_series(DATE '2025-08-01', DATE '2026-03-31', INTERVAL 1 DAY) days (day)
),
daily AS (
    SELECT
        source_name, load_date, count(id) AS rows_loaded,
        count(id) - count(DISTINCT id) AS repeated_rows,
        median(count(id)) OVER (
            PARTITION BY source_name, weekday(load_date) ORDER BY load_date
            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM loaded
    GROUP BY source_name, load_date
)
SELECT
    *, if(rows_loaded < baseline / 2, 'low', if(rows_loaded > baseline * 2, 'high', 'normal')) AS status
FROM daily
WHERE load_date BETWEEN '2025-09-01' AND '2026-03-31'
