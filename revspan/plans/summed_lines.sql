-- The core rows of model_lines, with recurring revenue as MRR.
SELECT md5(coalesce(array_to_string(dims, ''), '')) AS revenue_key, dims, buyer, product, revenue_type, month,
       sum(revenue)::DECIMAL(18,2) AS revenue,
       sum(if(revenue_type IN ('1', 'Recurring'), revenue, 0))::DECIMAL(18,2) AS mrr,
       sum(volume)::BIGINT AS volume
FROM model_lines
WHERE revenue <> 0 AND month IS NOT NULL
GROUP BY dims, buyer, product, revenue_type, month
