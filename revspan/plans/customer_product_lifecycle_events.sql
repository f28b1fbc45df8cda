WITH ${standard_model},
long AS (
    SELECT revenue_key AS customer_product_lifecycle_events_key, ${named_customer_levels}, ${named_product_levels}, month_roll,
           period_type, is_dropped, is_kept
    FROM product_states
)
FROM long PIVOT (
    max(is_dropped::INT) AS product_churn_flag, max(is_kept::INT) AS product_existing_flag
    FOR period_type IN ('lm', 'l3m', 'ltm', 'ytd'))
