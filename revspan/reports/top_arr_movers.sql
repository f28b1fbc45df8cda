SELECT period_type, month_roll, kpi AS movement,
       (row_number() OVER (PARTITION BY period_type, month_roll, kpi ORDER BY abs(kpi_value) DESC, customer_level_1))::INT AS position,
       customer_level_1, kpi_value AS amount,
       abs(kpi_value)::DOUBLE / sum(abs(kpi_value)) OVER (PARTITION BY period_type, month_roll, kpi) AS share
FROM (${customer_waterfall})
WHERE kpi NOT IN ('bop_arr', 'grr', 'nrr', 'eop_arr')
QUALIFY position <= 10
