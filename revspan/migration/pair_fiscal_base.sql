WITH months AS (${monthly_revenue})
SELECT m.monthly_revenue_key, m.month_roll, base.monthly_revenue_key AS base_key, m.arr,
       coalesce(base.arr, 0) AS arr_ytd, (m.arr - arr_ytd)::DECIMAL(18,2) AS arr_ytd_delta
FROM months m
LEFT JOIN months base
    ON (base.customer_key, base.product_key, base.month_roll) = (m.customer_key, m.product_key, (m.month_roll - to_months(m.ytd_helper))::DATE)
