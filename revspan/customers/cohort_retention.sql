WITH ${customer_arr_grid},
members AS (
    SELECT *, first(arr) OVER history AS opening, sum(arr) OVER history AS arr_so_far
    FROM grid WHERE month >= first_active
    WINDOW history AS (PARTITION BY customer_name ORDER BY month)
)
SELECT first_active AS cohort_month, datediff('month', first_active, month)::INT AS age_months,
       count(*) AS cohort_customers, count(*) FILTER (arr > 0) AS active_customers,
       sum(opening)::DECIMAL(18,2) AS start_arr, sum(arr)::DECIMAL(18,2) AS arr,
       (((100 * sum(arr_so_far))::BIGINT // 12) * 0.01)::DECIMAL(18,2) AS cumulative_mrr,
       sum(arr)::DOUBLE / sum(opening) AS net_retention, sum(least(greatest(arr, 0), opening))::DOUBLE / sum(opening) AS gross_retention
FROM members GROUP BY 1, 2
