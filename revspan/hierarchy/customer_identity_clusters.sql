WITH RECURSIVE cleaned AS (
    SELECT account_id, field, trim(regexp_replace(lower(nfc_normalize(value)), ' +', ' ', 'g'), ' ') AS value
    FROM accounts UNPIVOT (value FOR field IN (customer_name, tax_ref, billing_domain))
),
links AS (SELECT DISTINCT a.account_id AS one, b.account_id AS other FROM cleaned a JOIN cleaned b USING (field, value) WHERE value <> ''),
reached AS (
    SELECT account_id, account_id AS origin FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links ON one = account_id WHERE origin < other
)
SELECT account_id, cluster_id, count(*) OVER cluster AS cluster_size, arg_min(customer_name, account_id) OVER cluster AS canonical_name
FROM (SELECT account_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) JOIN accounts USING (account_id)
WINDOW cluster AS (PARTITION BY cluster_id)
