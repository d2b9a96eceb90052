-- uses: stage_spells, fct_opportunities
SELECT * FROM stage_spells SEMI JOIN fct_opportunities USING (opp_id)
