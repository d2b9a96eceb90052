-- uses: fct_leads
SELECT date_trunc('month', mql_at)::DATE, segment, list(response_minutes)
FROM (SELECT * REPLACE (unnest([segment, 'All']) AS segment) FROM fct_leads)
WHERE response_minutes IS NOT NULL GROUP BY ALL
