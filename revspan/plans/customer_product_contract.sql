WITH ${standard_model}
SELECT ${named_customer_levels}, ${named_product_levels},
       started AS product_start_month, ended AS product_end_month, dropped AS product_churn_month
FROM holding_terms
