WITH ${standard_model}
SELECT kpi, kpi_value
FROM (SELECT ${bridge_amounts} FROM bridge) UNPIVOT (kpi_value FOR kpi IN (${bridge_amounts}))
WHERE kpi_value <> 0 OR kpi = 'eop_arr'
