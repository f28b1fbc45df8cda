WITH ${standard_model},
facts AS (SELECT *, ${dimension_keys}, list_transform(dims, lambda v: coalesce('+' || v, '')) AS ordered FROM core),
described AS (
    SELECT month, revenue, mrr, volume,
           first(buyer) OVER (PARTITION BY customer_key ORDER BY ordered[1:11] DESC) AS customer,
           first(product[1]) OVER (PARTITION BY product_key ORDER BY ordered[13:14] DESC) AS product_level_1,
           first(dims[16]) OVER (PARTITION BY other_key ORDER BY ordered[15:16] DESC) AS other_dim_2
    FROM facts
)
SELECT year(month)::INT AS year, 'Q' || quarter(month) AS quarter, customer[2] AS customer_level_2, product_level_1, other_dim_2,
       sum(revenue)::DECIMAL(18,2) AS revenue, sum(mrr)::DECIMAL(18,2) AS recurring_revenue, sum(volume)::BIGINT AS volume,
       count(DISTINCT customer[1]) AS customers, sum(mrr)::DOUBLE / nullif(sum(revenue), 0) AS recurring_share
FROM described GROUP BY 1, 2, 3, 4, 5
