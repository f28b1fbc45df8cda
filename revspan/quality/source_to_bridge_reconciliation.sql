WITH ${standard_model}
SELECT l.month,
       CASE WHEN coalesce(l.revenue, 0) = 0 THEN 'no_revenue'
            WHEN l.month IS NULL THEN 'bad_month'
            WHEN NOT coalesce(l.revenue_type IN ('1', 'Recurring'), false) THEN 'not_recurring'
            WHEN c.revenue = 0 THEN 'nets_to_zero'
            WHEN c.revenue_key IN (SELECT revenue_key FROM product_states) THEN 'in_bridge'
            ELSE 'not_matched' END AS fate,
       count(*) AS lines, count(*) - count(DISTINCT line_id) AS repeated_lines, coalesce(sum(l.revenue), 0)::DECIMAL(18,2) AS revenue
FROM (SELECT line_id, ${standard_columns} FROM billing_lines) l
LEFT JOIN core c ON c.dims IS NOT DISTINCT FROM l.dims AND c.month = l.month
GROUP BY 1, 2
