-- uses: metric_wording, variant_wording, team_amount_variants, stg_contacts, overall_metric_values
WITH
variants (metric_name, variant_key, team, variant_value) AS (
    SELECT 'pipeline_created', variant_key, fix_owner, variant_value FROM team_amount_variants
    UNION ALL
    SELECT 'mql_volume', 'hubspot_40', 'Marketing Ops', count(*)
    FROM stg_contacts WHERE NOT is_internal AND hs_lead_score >= 40
    UNION ALL
    SELECT metric_name, 'canonical', 'RevOps', value
    FROM overall_metric_values WHERE metric_name IN ('pipeline_created', 'mql_volume')
),
gaps AS (
    SELECT
        *, round(value * 100)::HUGEINT AS base_cents,
        round(variant_value * 100)::HUGEINT - base_cents AS gap_cents
    FROM variants JOIN overall_metric_values USING (metric_name)
)
SELECT
    metric_name, label AS metric_label, variant_key, variant_label, team AS source_team,
    variant_value, value AS canonical_value,
    if(variant_key = 'canonical', 0, gap_cents / 100) AS abs_delta,
    if(
        variant_key = 'canonical',
        0,
        sign(gap_cents) * ((20000 * abs(gap_cents) + base_cents) // nullif(2 * base_cents, 0)) / 10000
    ) AS pct_delta,
    divergence_reason, team AS fix_owner
FROM gaps
JOIN metric_wording USING (metric_name)
JOIN variant_wording USING (variant_key)
