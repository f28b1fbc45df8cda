WITH cells AS (
    FROM (SELECT * EXCLUDE (line_id, contract_id, revenue, entity_id, quantity, posted_at) FROM billing_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS frequency, true AS is_row FROM cells)
SELECT column_name, count(is_row) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count, count(DISTINCT value) AS distinct_values,
       count(DISTINCT translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS distinct_folded,
       max(length(value))::INT AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE billing_lines) WHERE column_type = 'VARCHAR') LEFT JOIN counted USING (column_name)
GROUP BY column_name
