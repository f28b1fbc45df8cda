WITH ${standard_model},
long AS (
    SELECT revenue_key AS delta_revenue_key, month_roll, ${dimension_keys}, ${named_customer_levels}, ${named_product_levels},
           period_type, new_customer, customer_churn, deactivation, reactivation, intermittent_churn, winback,
           cross_sell, product_churn, upsell, downsell
    FROM bridge
)
FROM long PIVOT (
    max(new_customer) AS delta_customer_new, max(customer_churn) AS delta_customer_churn,
    max(deactivation) AS deactivation, max(reactivation) AS reactivation,
    max(intermittent_churn) AS intermittent_churn, max(winback) AS winback, max(cross_sell) AS delta_cross_sell,
    max(product_churn) AS delta_downgrade, max(upsell) AS delta_upsell, max(downsell) AS delta_downsell
    FOR period_type IN ('lm', 'l3m', 'ltm', 'ytd'))
