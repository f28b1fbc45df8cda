WITH ${standard_model},
hashed AS (
    SELECT unnest(['revenue_key', 'customer_key', 'product_key', 'other_key']) AS key_name,
           unnest([dims, dims[1:11], dims[13:14], dims[15:16]]) AS parts, mrr
    FROM core
)
SELECT key_name, md5(coalesce(array_to_string(parts, ''), '')) AS key_value, count(DISTINCT parts) AS variants, count(*) AS fact_rows,
       sum(mrr)::DECIMAL(18,2) AS mrr, (sum(mrr) * (count(DISTINCT parts) - 1))::DECIMAL(18,2) AS overcounted_mrr,
       count(DISTINCT list_transform(parts, lambda part: coalesce(part, ''))) = 1 AS blanks_only
FROM hashed GROUP BY key_name, key_value HAVING variants > 1
