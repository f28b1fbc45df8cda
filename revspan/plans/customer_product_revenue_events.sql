WITH ${standard_model},
long AS (
    SELECT revenue_key, dims, buyer, product, month_roll, deactivated, lapsed,
           period_type, reactivated, won_back, cross_sold, upsold, downsold
    FROM flagged
)
SELECT revenue_key AS customer_product_revenue_events_key, ${dimension_keys},
       ${named_customer_levels}, dims[10] AS customer_name, dims[11] AS customer_region, ${named_product_levels}, month_roll,
       lm_winback_helper AS winback_helper, deactivated::INT AS deactivation_helper,
       lm_reactivation_helper AS reactivation_helper, lapsed::INT AS intermittent_churn_helper,
       COLUMNS('^lm_.*_flag$|^l3m_|^ltm_|^ytd_')
FROM long PIVOT (
    max(reactivated::INT) AS reactivation_helper, max(won_back::INT) AS winback_helper,
    max(cross_sold::INT) AS cross_sell_flag, max(upsold::INT) AS upsell_flag, max(downsold::INT) AS downsell_flag
    FOR period_type IN ('lm', 'l3m', 'ltm', 'ytd'))
