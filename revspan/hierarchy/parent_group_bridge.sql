WITH owners AS (
    SELECT customer_name, arg_min(coalesce(root_id, account_id), account_id) AS owner
    FROM accounts JOIN (${account_ultimate_parent}) USING (account_id) GROUP BY ALL
),
model_lines AS (
    SELECT [coalesce('account:' || owner, 'name:' || customer_name)] AS buyer, [service_line, subservice] AS product,
           buyer || [is_recurring] || product || [entity_id::VARCHAR, entity] AS dims,
           is_recurring AS revenue_type, ${readable_month} AS month, revenue, 1 AS volume
    FROM billing_lines LEFT JOIN owners USING (customer_name)
),
fiscal_year AS (SELECT 4 AS start_month),
${model_steps}
SELECT period_type, month_roll, count(*) AS segments, ${summed_bridge_amounts} FROM bridge GROUP BY ALL
