SELECT campaign, period, count(*), count(DISTINCT hs_contact_id)
FROM (
    SELECT *, unnest([strftime(event_at_utc, '%Y-%m'), 'All']) AS period
    FROM raw_hs_marketing_events WHERE hs_contact_id != ''
) GROUP BY ALL
