-- uses: fct_metric_values
SELECT metric_name, value FROM fct_metric_values WHERE grain = 'window' AND segment = 'All'
