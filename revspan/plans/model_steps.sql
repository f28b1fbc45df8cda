-- Common table expressions: the whole model, row by row, over
--   model_lines (dims, buyer, product, revenue_type, month, revenue, volume) and fiscal_year (start_month).
core AS (${summed_lines}),
settings AS (SELECT [1, 3, 12] AS lags, false AS supplies_mrr),
${steps_from_core}