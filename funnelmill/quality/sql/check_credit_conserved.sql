-- uses: fct_attribution, fct_opportunities
SELECT
    opp_id, attribution_model, sum(attributed_amount::DECIMAL(18, 2))::DOUBLE AS total_attributed,
    opp_amount, round((total_attributed - opp_amount) * 100)::BIGINT AS gap_cents,
    abs(gap_cents) > 5 AS is_violation
FROM fct_attribution JOIN fct_opportunities USING (opp_id)
GROUP BY opp_id, attribution_model, opp_amount
