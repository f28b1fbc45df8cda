WITH ${standard_model}
SELECT product_level_1, period_type, month_roll, sum(COLUMNS(* EXCLUDE (product_level_1, period_type, month_roll)))::DECIMAL(18,2)
FROM (
    SELECT product[1] AS product_level_1, period_type, month_roll, bop_arr, new_customer, customer_churn, deactivation, reactivation,
           intermittent_churn, winback, cross_sell, product_churn, upsell, downsell,
           eop_arr - nrr - new_customer - deactivation - reactivation - intermittent_churn - winback AS residual, eop_arr
    FROM bridge
)
GROUP BY product_level_1, period_type, month_roll
