WITH ${standard_model},
supplied AS (SELECT revenue_key, ${dimension_keys}, revenue_type, month_roll, revenue FROM monthly)
SELECT revenue_key AS monthly_revenue_key, customer_key, product_key, revenue_type, month_roll,
       max(if(revenue <> 0, month_roll, NULL)) OVER (PARTITION BY customer_key, product_key) AS last_active_month,
       revenue AS mrr,
       CASE WHEN revenue_type IN ('1', 'Recurring') THEN 12 * revenue
            WHEN month_roll <= last_active_month THEN sum(revenue) OVER (PARTITION BY revenue_key ORDER BY month_roll ROWS 11 PRECEDING)
            ELSE 0 END::DECIMAL(18,2) AS arr
FROM supplied
