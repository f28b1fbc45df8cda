-- The bridge summed per period type and month, with its retention rates.
SELECT *, (eop_arr - nrr - new_customer)::DECIMAL(18,2) AS unexplained,
       grr::DOUBLE / nullif(bop_arr, 0) AS grr_rate, nrr::DOUBLE / nullif(bop_arr, 0) AS nrr_rate
FROM (SELECT period_type, month_roll, count(*) AS segments, ${summed_bridge_amounts} FROM bridge GROUP BY ALL)
