WITH model_lines AS (SELECT ${standard_columns}, coalesce(quantity, 0) AS volume FROM billing_lines),
fiscal_year AS (SELECT 4 AS start_month),
${model_steps}
SELECT product[1] AS product_level_1, period_type, month_roll,
       sum(upsell)::DECIMAL(18,2) AS upsell, sum(downsell)::DECIMAL(18,2) AS downsell, sum(COLUMNS('^(up|down)sell_'))
FROM split_bridge GROUP BY ALL
