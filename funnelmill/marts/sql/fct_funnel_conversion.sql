-- uses: fct_leads
WITH counted AS (
    SELECT
        if(grouping(segment) = 1, 'All', segment) AS segment,
        [
            count(*) FILTER (is_mql), count(*) FILTER (reached_sal), count(*) FILTER (reached_sql),
            count(*) FILTER (reached_opp), count(*) FILTER (is_won)
        ] AS counts
    FROM fct_leads
    GROUP BY ROLLUP (fct_leads.segment)
)
SELECT
    segment, ['MQL', 'SAL', 'SQL', 'Opportunity', 'Closed Won'][stage_order] AS stage, stage_order,
    counts[stage_order] AS leads_reaching, counts[stage_order - 1] AS prior_stage_count,
    ((20000 * leads_reaching + prior_stage_count) // nullif(2 * prior_stage_count, 0)) / 10000
        AS conversion_rate
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_order FROM counted)
