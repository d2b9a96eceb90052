-- uses: fct_opportunities
SELECT segment, opp_stage_num, sum(opp_amount) FROM fct_opportunities
WHERE currency = 'USD' AND NOT is_closed GROUP BY ALL
