WITH ${standard_model}
SELECT buyer[1] AS customer_level_1, month_roll, count(*) AS segments, ${summed_bridge_amounts}
FROM bridge WHERE period_type = 'lm' GROUP BY ALL
