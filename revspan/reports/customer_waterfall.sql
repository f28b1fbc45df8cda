WITH ${standard_model}
SELECT customer_level_1, period_type, month_roll, kpi,
       list_position(['bop_arr', 'customer_churn', 'product_churn', 'downsell', 'grr', 'upsell', 'cross_sell', 'nrr',
                      'new_customer', 'eop_arr'], kpi)::INT AS step,
       kpi_value
FROM (SELECT buyer[1] AS customer_level_1, period_type, month_roll, ${summed_bridge_amounts} FROM bridge GROUP BY ALL)
UNPIVOT (kpi_value FOR kpi IN (${bridge_amounts}))
WHERE kpi_value <> 0 OR kpi = 'eop_arr'
