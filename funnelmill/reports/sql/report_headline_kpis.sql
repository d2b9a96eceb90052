-- uses: overall_metric_values
SELECT
    any_value(value) FILTER (metric_name = 'pipeline_created') AS net_new_amount,
    any_value(value) FILTER (metric_name = 'mql_volume') AS mql_volume,
    any_value(value) FILTER (metric_name = 'win_rate') AS win_rate,
    any_value(value) FILTER (metric_name = 'sla_compliance') AS sla_compliance
FROM overall_metric_values
