WITH RECURSIVE chains AS (
    SELECT contract_id, contract_id AS origin_id, start_date AS origin_start, 0 AS renewals, coalesce(contract_value, 0) AS chain_value
    FROM subscriptions s
    WHERE NOT EXISTS (FROM subscriptions p WHERE p.contract_id = s.renewed_from AND p.contract_id <> s.contract_id)
    UNION ALL
    SELECT s.contract_id, origin_id, origin_start, renewals + 1, chain_value + coalesce(s.contract_value, 0)
    FROM chains c JOIN subscriptions s ON s.renewed_from = c.contract_id AND s.contract_id <> c.contract_id
)
SELECT contract_id, origin_id, origin_start, renewals, chain_value, origin_id IS NULL AS in_cycle
FROM subscriptions LEFT JOIN chains USING (contract_id)
