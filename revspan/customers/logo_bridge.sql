WITH ${customer_arr_grid},
openings AS (
    SELECT month AS month_roll, unnest(['lm', 'l3m', 'ltm', 'ytd']) AS period_type,
           (month - to_months(unnest([1, 3, 12, (month(month) + 8) % 12 + 1])::INT))::DATE AS opening
    FROM billed_months
),
pairs AS (
    SELECT period_type, month_roll, now.arr > 0 AS active, coalesce(was.arr > 0, false) AS was_active, now.first_active < opening AS known
    FROM openings LEFT JOIN grid now ON now.month = month_roll LEFT JOIN grid was ON was.customer_name = now.customer_name AND was.month = opening
)
SELECT period_type, month_roll, count(*) FILTER (was_active) AS bop_customers,
       count(*) FILTER (active AND NOT was_active AND NOT known) AS new_customers, count(*) FILTER (active AND NOT was_active AND known) AS returned,
       count(*) FILTER (was_active AND NOT active) AS lost, count(*) FILTER (active) AS eop_customers
FROM pairs GROUP BY period_type, month_roll
