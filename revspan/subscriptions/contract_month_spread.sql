WITH billing_dates AS (
    SELECT *, count(*) OVER (PARTITION BY contract_id) AS term
    FROM (SELECT *, unnest(range(datediff('month', start_date, end_date) + 1))::INT AS step FROM subscriptions)
    WHERE contract_value IS NOT NULL AND start_date + to_months(step) <= end_date
)
SELECT contract_id, date_trunc('month', start_date + to_months(step))::DATE AS month, customer_name, service_line, subservice,
       term::INT AS term_months, if(step = term - 1, contract_value - instalment * step, instalment)::DECIMAL(18,2) AS revenue
FROM (SELECT *, ((contract_value::DECIMAL(38,2) * 100)::BIGINT // term) * 0.01 AS instalment FROM billing_dates)
