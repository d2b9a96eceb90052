-- uses: metric_terms, metric_wording, overall_metric_values
SELECT
    metric_name, label, kpi_number, definition, period_grain, owner, source_systems,
    freshness_sla, value AS expected_window_value
FROM metric_terms
JOIN metric_wording USING (metric_name)
JOIN overall_metric_values USING (metric_name)
