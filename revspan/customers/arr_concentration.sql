WITH ${customer_arr_grid},
ranked AS (
    SELECT month, arr, row_number() OVER largest_first AS place, sum(arr) OVER largest_first - arr AS above,
           sum(arr) OVER (PARTITION BY month) AS total
    FROM grid WHERE arr > 0
    WINDOW largest_first AS (PARTITION BY month ORDER BY arr DESC, customer_name)
)
SELECT month, count(*) AS active_customers, total::DECIMAL(18,2) AS total_arr,
       (sum(arr) FILTER (place <= 1))::DOUBLE / total AS top_1_share, (sum(arr) FILTER (place <= 10))::DOUBLE / total AS top_10_share,
       (sum(arr) FILTER (place <= 100))::DOUBLE / total AS top_100_share,
       count(*) FILTER (5 * above < 4 * total) AS customers_for_80, sum((arr::DOUBLE / total) ** 2) AS hhi
FROM ranked GROUP BY month, total
