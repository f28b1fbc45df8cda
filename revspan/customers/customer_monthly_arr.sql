WITH ${customer_arr_grid},
by_product AS (
    SELECT buyer[1] AS customer_name, month, concat(product[1], product[2]) AS product, sum(mrr) AS mrr FROM core GROUP BY 1, 2, 3
)
SELECT customer_name, month AS month_roll, arr, lag(arr, 1, 0) OVER history AS arr_lm, lag(arr, 12, 0) OVER history AS arr_ltm,
       (SELECT count(*) FROM by_product p WHERE p.customer_name = g.customer_name AND p.month = g.month AND mrr > 0) AS products,
       count(*) FILTER (arr > 0) OVER history AS active_months
FROM grid g
WHERE month >= (SELECT min(joined) FROM buyer_terms WHERE buyer[1] = g.customer_name)
WINDOW history AS (PARTITION BY customer_name ORDER BY month)
