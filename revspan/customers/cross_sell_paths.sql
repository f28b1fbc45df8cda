WITH ${standard_model},
adopted AS (
    SELECT *, count(*) OVER (PARTITION BY family) AS adopters
    FROM (
        SELECT customer, family, min(month) AS month, arg_min(arr, month) AS arr
        FROM (SELECT buyer[1] AS customer, product[1] AS family, month, 12 * sum(mrr) AS arr FROM core GROUP BY ALL)
        WHERE customer IS NOT NULL AND family IS NOT NULL AND arr > 0
        GROUP BY customer, family
    )
)
SELECT a.family AS from_family, b.family AS to_family, count(*) AS customers, a.adopters AS from_adopters,
       count(*)::DOUBLE / a.adopters AS follow_rate, median(datediff('month', a.month, b.month))::DOUBLE AS median_months,
       sum(b.arr)::DECIMAL(18,2) AS landed_arr
FROM adopted a JOIN adopted b ON a.customer = b.customer AND a.month < b.month
GROUP BY a.family, b.family, a.adopters
