SELECT service_line, date_trunc('month', end_date)::DATE AS due_month, count(*) AS due_contracts, count(*) FILTER (renewed) AS renewed_contracts,
       sum(contract_value)::DECIMAL(18,2) AS due_value, sum(if(renewed, contract_value, 0))::DECIMAL(18,2) AS renewed_value,
       renewed_contracts::DOUBLE / due_contracts AS renewal_rate, renewed_value::DOUBLE / nullif(due_value, 0) AS value_rate
FROM (
    SELECT *, EXISTS (FROM subscriptions r WHERE r.renewed_from = s.contract_id AND r.contract_id <> s.contract_id) AS renewed
    FROM subscriptions s WHERE start_date <= end_date AND contract_value IS NOT NULL
)
GROUP BY 1, 2
