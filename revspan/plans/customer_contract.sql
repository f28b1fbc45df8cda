WITH ${standard_model}
SELECT ${named_customer_levels}, joined AS customer_join_month, ended AS customer_end_month, churned AS customer_churn_month
FROM buyer_terms
