-- uses: variant_wording, deals_counted_by_team
WITH teams (variant_key, team) AS (
    VALUES
        ('sales', 'Sales Ops'), ('marketing', 'Marketing Ops'),
        ('finance', 'Finance'), ('data_team', 'Data Eng')
)
SELECT
    variant_key, variant_label, team AS source_team, divergence_reason, team AS fix_owner,
    sum(amount)::DOUBLE AS variant_value
FROM teams
JOIN variant_wording USING (variant_key)
LEFT JOIN deals_counted_by_team USING (variant_key)
GROUP BY ALL
