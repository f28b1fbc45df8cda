WITH ${standard_model}
SELECT ${named_customer_levels}, min(month) AS customer_join_month, max(month) AS customer_end_month,
       (max(month) + INTERVAL 1 MONTH)::DATE AS customer_churn_month, count(DISTINCT month) AS billed_months,
       (12 * sum(mrr) FILTER (month = ended))::DECIMAL(18,2) AS end_arr
FROM (SELECT *, max(month) OVER (PARTITION BY buyer) AS ended FROM core WHERE mrr <> 0)
GROUP BY buyer
