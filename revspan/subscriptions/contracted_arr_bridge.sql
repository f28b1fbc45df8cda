WITH covered AS (
    SELECT *, least(end_date, last_day(month)) - greatest(start_date, month) + 1 AS days, end_date - start_date + 1 AS term_days
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS month
        FROM subscriptions WHERE contract_value IS NOT NULL AND start_date <= end_date
    )
),
earned AS (
    SELECT [c.customer_name, 'Recurring', c.service_line, c.subservice] AS dims, month, coalesce(s.revenue, 0) AS mrr,
           sign(contract_value) * (((abs(contract_value) * 200)::HUGEINT * days + term_days) // (2 * term_days)) AS cents,
           (20000 * days + day(last_day(month))) // (2 * day(last_day(month))) AS ten_thousandths
    FROM covered c LEFT JOIN (${contract_month_spread}) s USING (contract_id, month)
),
core AS (
    SELECT md5(array_to_string(dims, '')) AS revenue_key, dims, dims[1:1] AS buyer, dims[3:4] AS product, dims[2] AS revenue_type,
           month, sum(cents)::BIGINT * 0.01 AS revenue, sum(mrr) AS mrr, sum(ten_thousandths) AS volume
    FROM earned WHERE cents <> 0 GROUP BY dims, month
),
fiscal_year AS (SELECT 4 AS start_month),
settings AS (SELECT [1, 3, 12] AS lags, true AS supplies_mrr),
${steps_from_core}
SELECT product[1] AS product_level_1, period_type, month_roll, count(*) AS segments, ${summed_bridge_amounts},
       (sum(volume)::BIGINT * 0.0001)::DECIMAL(18,4) AS volume
FROM bridge GROUP BY ALL
