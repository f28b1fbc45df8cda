WITH both_sides AS (
    SELECT DISTINCT *, true AS original FROM billing_lines
    UNION ALL BY NAME
    SELECT *, false AS original FROM (${billing_changes_merge})
)
SELECT service_line, month, (12 * sum(if(original, revenue, 0)))::DECIMAL(18,2) AS original_arr,
       (12 * sum(if(original, 0, revenue)))::DECIMAL(18,2) AS corrected_arr, (corrected_arr - original_arr)::DECIMAL(18,2) AS restatement
FROM (SELECT * REPLACE (${readable_month} AS month) FROM both_sides)
WHERE is_recurring IN ('1', 'Recurring') AND revenue <> 0 AND month IS NOT NULL
GROUP BY service_line, month
