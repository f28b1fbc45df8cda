WITH entries AS (
    SELECT profile, dimension,
           translate(source_column, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS source,
           translate(mapped_column, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS target
    FROM column_mappings
),
counts AS (
    SELECT profile, count(*) AS entries,
           count(*) FILTER (source IS NULL OR source NOT IN (SELECT column_name FROM (DESCRIBE billing_lines))) AS unknown_sources,
           (SELECT count(*) FROM (SELECT target FROM entries r WHERE r.profile = e.profile GROUP BY target HAVING count(target) > 1))
               AS repeated_targets,
           5 - count(DISTINCT target) FILTER (target IN ('customer_level_1', 'product_level_1', 'revenue_type', 'month', 'revenue'))
               AS missing_required,
           count(*) FILTER (target IS NULL OR list_filter(['customer', 'product', 'other'], lambda word: contains(target, word))
               <> if(coalesce(dimension, 'null') = 'null', [], [dimension])) AS misfiled
    FROM entries e GROUP BY profile
)
SELECT *, unknown_sources + repeated_targets + missing_required + misfiled = 0 AS valid FROM counts
