WITH ${standard_model}
SELECT customer AS customer_level_1, month_roll,
       lm_total AS total_arr, l3m_total AS total_arr_l3m, ltm_total AS total_arr_ltm, ytd_total AS total_arr_ytd,
       lm_before AS prev_arr, lm_after AS next_arr, l3m_before AS prev_arr_l3m, l3m_after AS next_arr_l3m,
       ltm_before AS prev_arr_ltm, ltm_after AS next_arr_ltm, ytd_before AS prev_arr_ytd, ytd_after AS next_arr_ytd
FROM gaps PIVOT (
    max(total::DECIMAL(18,2)) AS total, max(before) AS before, max(after) AS after FOR period_type IN ('lm', 'l3m', 'ltm', 'ytd'))
