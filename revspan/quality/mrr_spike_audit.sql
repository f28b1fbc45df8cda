WITH ${standard_model}
SELECT revenue_key, month_roll, buyer[1] AS customer_level_1, mrr, billed_months, typical::DOUBLE AS median_mrr, mrr / typical::DOUBLE AS ratio
FROM monthly
JOIN (SELECT revenue_key, count(*) AS billed_months, median(mrr::DECIMAL(21,3)) AS typical FROM monthly WHERE mrr > 0 GROUP BY ALL)
USING (revenue_key)
WHERE billed_months >= 6 AND mrr > 10 * typical
