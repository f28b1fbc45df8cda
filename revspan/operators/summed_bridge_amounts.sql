-- Select list: the ten amounts summed over bridge rows.
sum(bop_arr)::DECIMAL(18,2) AS bop_arr, sum(customer_churn)::DECIMAL(18,2) AS customer_churn,
sum(product_churn)::DECIMAL(18,2) AS product_churn, sum(downsell)::DECIMAL(18,2) AS downsell,
sum(grr)::DECIMAL(18,2) AS grr, sum(upsell)::DECIMAL(18,2) AS upsell, sum(cross_sell)::DECIMAL(18,2) AS cross_sell,
sum(nrr)::DECIMAL(18,2) AS nrr, sum(new_customer)::DECIMAL(18,2) AS new_customer, sum(eop_arr)::DECIMAL(18,2) AS eop_arr
