SELECT md5(coalesce(array_to_string(dims, ''), '')) AS revenue_key, ${dimension_keys}, month, sum(revenue)::DECIMAL(18,2) AS revenue,
       sum(if(revenue_type IN ('1', 'Recurring'), revenue, 0))::DECIMAL(18,2) AS mrr, count(*) AS volume, max(posted_at) AS last_posted_at
FROM (SELECT ${standard_columns}, posted_at FROM billing_lines)
WHERE revenue <> 0 AND month IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
