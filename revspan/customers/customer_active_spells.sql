WITH ${customer_arr_grid},
spells AS (
    SELECT customer_name, latest, min(month) AS start_month, max(month) AS end_month, arg_min(arr, month) AS start_arr, arg_max(arr, month) AS end_arr
    FROM (SELECT *, count(*) FILTER (arr <= 0) OVER (PARTITION BY customer_name ORDER BY month) AS breaks FROM grid)
    WHERE arr > 0 GROUP BY customer_name, latest, breaks
)
SELECT customer_name, (row_number() OVER history)::INT AS spell_no, start_month, end_month, start_arr, end_arr,
       (datediff('month', end_month, lead(start_month) OVER history) - 1)::INT AS pause_months,
       CASE WHEN pause_months IN (1, 3) THEN 'short_pause' WHEN pause_months = 2 THEN 'deactivation'
            WHEN pause_months > 3 THEN 'intermittent_churn' WHEN end_month = latest THEN 'active' ELSE 'churn' END AS outcome
FROM spells
WINDOW history AS (PARTITION BY customer_name ORDER BY start_month)
