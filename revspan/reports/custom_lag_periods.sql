WITH model_lines AS (SELECT ${standard_columns}, 1 AS volume FROM billing_lines),
fiscal_year AS (SELECT 4 AS start_month),
settings AS (SELECT [2, 6, 24] AS lags, false AS supplies_mrr),
core AS (${summed_lines}),
${steps_from_core},
${periods_side_by_side}
