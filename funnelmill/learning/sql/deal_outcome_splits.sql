-- uses: fct_opportunities
SELECT
    opp_id,
    CASE
        WHEN is_closed AND close_date < '2026-01-01' THEN 'train'
        WHEN is_closed AND close_date IS NOT NULL THEN 'test'
        ELSE 'unlabelled'
    END AS wanted_split
FROM fct_opportunities
