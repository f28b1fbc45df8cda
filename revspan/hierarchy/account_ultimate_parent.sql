WITH RECURSIVE owned AS (
    SELECT account_id, account_id AS root_id, customer_name AS root_name, 0 AS depth
    FROM accounts a
    WHERE NOT EXISTS (FROM accounts p WHERE p.account_id = a.parent_id AND p.account_id <> a.account_id)
    UNION ALL
    SELECT a.account_id, root_id, root_name, depth + 1
    FROM owned o JOIN accounts a ON a.parent_id = o.account_id AND a.account_id <> o.account_id
)
SELECT account_id, root_id, root_name, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS group_accounts, root_id IS NULL AS in_cycle
FROM accounts LEFT JOIN owned USING (account_id)
