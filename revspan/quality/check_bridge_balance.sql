WITH ${standard_model}
SELECT * EXCLUDE (product_key, other_key)
FROM (
    SELECT revenue_key, ${dimension_keys}, buyer[1] AS customer_level_1, product[1] AS product_level_1, month_roll, period_type,
           ${bridge_amounts}
    FROM bridge
)
JOIN (
    SELECT customer_level_1, product_level_1, month_roll, period_type,
           bop_arr AS net_bop, downsell AS net_downsell, upsell AS net_upsell, cross_sell AS net_cross_sell, nrr AS net_nrr,
           new_customer AS net_new_customer, customer_churn AS net_customer_churn, product_churn AS net_product_churn, eop_arr AS net_eop
    FROM (
        SELECT buyer[1] AS customer_level_1, product[1] AS product_level_1, month_roll, period_type, ${summed_bridge_amounts}
        FROM bridge GROUP BY ALL
    )
    WHERE round(nrr + new_customer) <> round(eop_arr)
) USING (customer_level_1, product_level_1, month_roll, period_type)
