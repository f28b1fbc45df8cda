WITH ${customer_arr_grid},
tenures AS (
    SELECT year(first_active)::INT AS cohort_year, datediff('month', first_active, month)::INT + 1 AS tenure_months, count(*) AS at_risk,
           count(*) FILTER (month = last_active AND month < latest) AS churned, count(*) FILTER (month = latest) AS censored
    FROM grid WHERE month BETWEEN first_active AND last_active GROUP BY 1, 2
)
SELECT *, product(1 - churned::DOUBLE / at_risk) OVER (PARTITION BY cohort_year ORDER BY tenure_months) AS survival FROM tenures
