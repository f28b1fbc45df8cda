WITH weights AS (
    SELECT customer_name, CASE WHEN 1000 * size > sum(size) OVER () THEN 1 WHEN md5(customer_name) < '2' THEN 8 END AS weight
    FROM (SELECT customer_name, sum(abs(revenue)) AS size FROM billing_lines WHERE customer_name IS NOT NULL GROUP BY ALL)
),
model_lines AS (SELECT ${standard_columns}, 1 AS volume FROM billing_lines JOIN weights USING (customer_name) WHERE weight > 0),
fiscal_year AS (SELECT 4 AS start_month),
${model_steps}
SELECT period_type, month_roll, count(DISTINCT customer_name) AS sampled_customers, ${summed_bridge_amounts}
FROM (SELECT *, unnest(range(weight)) AS copy FROM bridge JOIN weights ON customer_name = buyer[1])
GROUP BY ALL
