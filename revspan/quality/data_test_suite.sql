SELECT *, failing_rows = 0 AS passed
FROM (
    SELECT 'check_unique_record' AS check_name, count(*) AS failing_rows FROM (${surplus_record_numbers})
    UNION ALL SELECT 'check_customer_granularity', count(*) FROM (${check_customer_granularity})
    UNION ALL SELECT 'check_product_granularity', count(*) FROM (${check_product_granularity})
    UNION ALL SELECT 'check_missing_months', count(*) FROM (${check_missing_months})
    UNION ALL SELECT 'check_bridge_balance', count(*) FROM (${check_bridge_balance})
)
