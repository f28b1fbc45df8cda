FROM (
    SELECT customer_key, product_key, min(month) AS min_month, max(month) AS max_month,
           datediff('month', min(month), max(month)) + 13 AS expected_months
    FROM (${core_revenue}) WHERE mrr <> 0 GROUP BY customer_key, product_key
)
JOIN (SELECT customer_key, product_key, count(DISTINCT month_roll) AS actual_month FROM (${monthly_revenue}) GROUP BY ALL)
USING (customer_key, product_key)
WHERE expected_months <> actual_month
