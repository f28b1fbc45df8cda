WITH lines AS (
    SELECT make_timestamp(epoch_us(posted_at))::DATE AS posted_day, entity_id, coalesce(revenue, 0) AS amount,
           ${readable_month} AS billed, posted_day >= billed + INTERVAL 2 MONTH AS late
    FROM billing_lines
)
SELECT posted_day, entity_id, count(*) AS lines, count(*) FILTER (amount < 0) AS credit_lines,
       count(*) FILTER (amount = 0 OR billed IS NULL) AS unusable_lines, count(*) FILTER (late) AS late_lines,
       sum(amount)::DECIMAL(18,2) AS revenue, sum(if(late, amount, 0))::DECIMAL(18,2) AS late_revenue
FROM lines GROUP BY posted_day, entity_id
