WITH latest AS (
    SELECT customer_name,
           any_value(COLUMNS('^(customer_s.*|customer_type|is_organic|anon_.*|client_business_type|company_size|region)$')
                     ORDER BY posted_at DESC, line_id DESC)
    FROM billing_lines GROUP BY customer_name
),
restated AS (
    SELECT latest.*, is_recurring, service_line, subservice, month, revenue, entity_id, entity
    FROM billing_lines JOIN latest USING (customer_name)
    UNION ALL BY NAME
    FROM billing_lines WHERE customer_name IS NULL
),
model_lines AS (SELECT ${standard_columns}, 1 AS volume FROM restated),
fiscal_year AS (SELECT 4 AS start_month),
${model_steps}
SELECT buyer[2] AS customer_level_2, period_type, month_roll, count(*) AS segments, ${summed_bridge_amounts} FROM bridge GROUP BY ALL
