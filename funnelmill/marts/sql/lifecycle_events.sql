-- uses: first_threshold_crossing
SELECT *, list_position(['New', 'MQL', 'SAL', 'SQL', 'Opportunity'], lifecycle_stage) AS stage_order
FROM (
    SELECT * FROM raw_hs_lifecycle_history WHERE lifecycle_stage != 'MQL'
    UNION ALL
    SELECT hs_contact_id, 'MQL', mql_at FROM first_threshold_crossing
)
WHERE stage_order IS NOT NULL
