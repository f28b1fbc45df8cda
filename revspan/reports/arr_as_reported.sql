WITH lines AS (
    SELECT service_line, ${readable_month} AS month, revenue, make_timestamp(epoch_us(posted_at)) AS posted, unnest(range(13))::INT AS lag_months
    FROM billing_lines WHERE is_recurring IN ('1', 'Recurring') AND revenue <> 0
)
SELECT service_line, month, lag_months,
       (12 * sum(if(posted < month + to_months(lag_months + 1), revenue, 0)))::DECIMAL(18,2) AS reported_arr,
       (12 * sum(revenue))::DECIMAL(18,2) AS final_arr, reported_arr::DOUBLE / nullif(final_arr, 0) AS completeness
FROM lines WHERE month IS NOT NULL GROUP BY service_line, month, lag_months
