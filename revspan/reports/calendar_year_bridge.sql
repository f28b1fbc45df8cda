WITH model_lines AS (SELECT ${standard_columns}, 1 AS volume FROM billing_lines),
fiscal_year AS (SELECT 1 AS start_month),
${model_steps}
SELECT dims[16] AS other_dim_2, month_roll, count(*) AS segments, ${summed_bridge_amounts}
FROM bridge WHERE period_type = 'ytd' GROUP BY ALL
