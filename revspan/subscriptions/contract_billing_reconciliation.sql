WITH charged AS (
    SELECT contract_id, month, sum(revenue)::DECIMAL(18,2) AS billed
    FROM (SELECT DISTINCT line_id, contract_id, ${readable_month} AS month, revenue FROM billing_lines)
    WHERE contract_id IS NOT NULL AND month IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
),
due AS (SELECT contract_id, month, revenue AS expected FROM (${contract_month_spread}) WHERE month <= (SELECT max(month) FROM charged))
SELECT contract_id, month, expected, billed, (coalesce(billed, 0) - coalesce(expected, 0))::DECIMAL(18,2) AS difference,
       CASE WHEN billed IS NULL THEN 'unbilled' WHEN expected IS NULL THEN 'uncontracted'
            WHEN billed > expected THEN 'overbilled' ELSE 'underbilled' END AS status
FROM charged FULL JOIN due USING (contract_id, month)
WHERE difference <> 0
