-- Core MRR, and monthly MRR as it comes out of a join to all three dimensions.
SELECT customer_key, product_key, mrr AS booked, NULL AS seen FROM (${core_revenue})
UNION ALL
SELECT customer_key, product_key, NULL, mrr
FROM (SELECT customer_key, product_key, other_key, mrr FROM (${monthly_revenue}))
JOIN (${dim_customer}) USING (customer_key) JOIN (${dim_product}) USING (product_key) JOIN (${dim_other}) USING (other_key)
