-- Common table expressions: every named customer's ARR in every month of the billed span.
${standard_model},
billed_span AS (SELECT min(month) AS earliest, max(month) AS latest FROM core),
billed_months AS (SELECT *, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month FROM billed_span),
grid AS (
    SELECT *, min(if(arr > 0, month, NULL)) OVER customer AS first_active, max(if(arr > 0, month, NULL)) OVER customer AS last_active
    FROM (
        SELECT customer_name, month, earliest, latest, coalesce(arr, 0)::DECIMAL(18,2) AS arr
        FROM (SELECT DISTINCT buyer[1] AS customer_name, unnest((SELECT list(month) FROM billed_months)) AS month FROM buyer_terms)
        JOIN billed_months USING (month)
        LEFT JOIN (SELECT buyer[1] AS customer_name, month, 12 * sum(mrr) AS arr FROM core GROUP BY ALL) USING (customer_name, month)
        WHERE customer_name IS NOT NULL
    )
    WINDOW customer AS (PARTITION BY customer_name)
)
