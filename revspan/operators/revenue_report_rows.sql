-- The revenue report over "monthly" and terms (customer, joined, churned).
SELECT revenue_key, ${dimension_keys}, revenue_type, month_roll, arr AS ltm_revenue, mrr,
       if(month_roll <= churned, sum(mrr) OVER (PARTITION BY buyer[1] ORDER BY month_roll), 0)::DECIMAL(18,2) AS cltv,
       volume, if(month_roll = joined, 1, 0) AS is_customer_new, if(month_roll = churned, 1, 0) AS is_customer_churn
FROM monthly LEFT JOIN terms ON customer = buyer[1]
