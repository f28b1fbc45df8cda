-- Select list: the ten amounts of a bridge row.
bop_arr, customer_churn, product_churn, downsell, grr, upsell, cross_sell, nrr, new_customer, eop_arr
