-- Which record of a group counts as the first is open, so only the groups and numbers are fixed.
SELECT customer_key, product_key, month, revenue_type, unnest(generate_series(2, count(*)))::INT AS rn
FROM (${core_revenue}) GROUP BY customer_key, product_key, month, revenue_type
