WITH model_lines AS (SELECT ${standard_columns}, 1 AS volume FROM billing_lines),
fiscal_year AS (SELECT 4 AS start_month),
settings AS (SELECT [1, 3, 12] AS lags, true AS supplies_mrr),
core AS (SELECT * REPLACE (revenue AS mrr) FROM (${summed_lines})),
${steps_from_core}
${company_bridge}
