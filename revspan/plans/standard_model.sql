-- Common table expressions: the model of billing_lines under the standard mapping and settings.
model_lines AS (SELECT ${standard_columns}, 1 AS volume FROM billing_lines),
fiscal_year AS (SELECT 4 AS start_month),
${model_steps}
