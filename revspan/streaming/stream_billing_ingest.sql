SELECT line_id, CASE WHEN coalesce(revenue, 0) = 0 THEN 'no_revenue' WHEN month IS NULL THEN 'bad_month' ELSE 'ok' END AS status,
       customer_name, month, revenue, if(status = 'ok', if(is_recurring IN ('1', 'Recurring'), revenue, 0), NULL) AS mrr, posted_at
FROM (SELECT DISTINCT * REPLACE (${readable_month} AS month) FROM billing_lines)
