-- uses: fct_leads
SELECT
    coalesce(s, 'All') AS segment, coalesce(l, 'All') AS lead_source, coalesce(c, 'All') AS cohort,
    count(*) AS mqls, count(*) FILTER (reached_sal) AS sals, count(*) FILTER (reached_sql) AS sqls,
    count(*) FILTER (reached_opp) AS opportunities, count(*) FILTER (is_won) AS wins
FROM (SELECT *, segment AS s, lead_source AS l, strftime(mql_at, '%Y-%m') AS c FROM fct_leads)
WHERE is_mql
GROUP BY CUBE (s, l, c)
HAVING count(*) > 0
