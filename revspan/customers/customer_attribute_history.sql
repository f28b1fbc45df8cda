WITH ${standard_model},
profiles AS (
    SELECT buyer, month FROM core WHERE buyer[1] IS NOT NULL GROUP BY buyer, month
    QUALIFY row_number() OVER (
        PARTITION BY buyer[1], month ORDER BY sum(volume) DESC, list_transform(buyer, lambda v: coalesce('+' || v, '')) DESC) = 1
),
versions AS (FROM profiles QUALIFY buyer IS DISTINCT FROM lag(buyer) OVER (PARTITION BY buyer[1] ORDER BY month))
SELECT * EXCLUDE (customer_level_1)
FROM (
    SELECT buyer[1] AS customer_name, (row_number() OVER history)::INT AS version_no, month AS valid_from,
           lead(month) OVER history AS valid_to, ${named_customer_levels}
    FROM versions
    WINDOW history AS (PARTITION BY buyer[1] ORDER BY month)
)
