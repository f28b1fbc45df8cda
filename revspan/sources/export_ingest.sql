WITH split AS (
    SELECT record_id, coalesce(regexp_full_match(raw_line, '(([^,"]*|"([^"]|"")*"),){8}([^,"]*|"([^"]|"")*")'), false) AS well_formed,
           list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM billing_exports WHERE line_no <> 1
),
judged AS (
    SELECT record_id, fields, ${readable_month} AS period,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN period IS NULL THEN 'bad_period'
                WHEN NOT regexp_full_match(fields[8], '-?\d{1,16}(\.\d\d?)?') THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM (SELECT *, fields[7] AS month FROM split)
)
SELECT record_id, status, ok[1] AS account, ok[2] AS market, ok[3] AS territory, ok[4] AS family, ok[5] AS sku,
       ok[6] AS charge_type, if(status = 'ok', period, NULL) AS period, ok[8]::DECIMAL(18,2) AS net_amount, ok[9] AS ledger
FROM (SELECT *, if(status = 'ok', fields, NULL) AS ok FROM judged)
