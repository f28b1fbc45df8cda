WITH both_systems AS (
    SELECT [customer_name, is_recurring, service_line, subservice, 'billing'] AS dims, ${readable_month} AS month, revenue
    FROM billing_lines
    UNION ALL
    SELECT [account, charge_type, family, sku, 'export'], period, net_amount FROM (${export_ingest}) WHERE status = 'ok'
),
model_lines AS (SELECT *, dims[1:1] AS buyer, dims[2] AS revenue_type, dims[3:4] AS product, 1 AS volume FROM both_systems),
fiscal_year AS (SELECT 4 AS start_month),
${model_steps}
SELECT dims[5] AS source, period_type, month_roll, count(*) AS segments, ${summed_bridge_amounts} FROM bridge GROUP BY ALL
