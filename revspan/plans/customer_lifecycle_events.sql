WITH ${standard_model},
long AS (
    SELECT revenue_key AS customer_lifecycle_events_key, ${named_customer_levels}, month_roll,
           period_type, is_new, is_churned, is_existing
    FROM customer_states
)
FROM long PIVOT (
    max(is_new::INT) AS customer_new_flag, max(is_churned::INT) AS customer_churn_flag, max(is_existing::INT) AS customer_existing_flag
    FOR period_type IN ('lm', 'l3m', 'ltm', 'ytd'))
