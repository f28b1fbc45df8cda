-- Produces every repeated row and only then sums them, so it suits small inputs only.
WITH ${standard_model},
keyed AS (SELECT *, ${dimension_keys} FROM core),
copies AS (
    SELECT revenue_key, customer_key, product_key, revenue_type, customer[1:9] AS buyer, p.product, month_roll, ytd_helper,
           list_transform(customer || [revenue_type] || p.product || other, lambda v: coalesce('+' || v, '')) AS copy,
           12 * sum(if(month = month_roll, mrr, 0)) AS arr, sum(if(month = month_roll, volume, 0)) AS volume
    FROM (SELECT * EXCLUDE (buyer, product) FROM keyed WHERE revenue <> 0)
    JOIN (SELECT DISTINCT customer_key, dims[1:11] AS customer FROM keyed) USING (customer_key)
    JOIN (SELECT DISTINCT product_key, product FROM keyed) p USING (product_key)
    JOIN (SELECT DISTINCT other_key, dims[15:16] AS other FROM keyed) USING (other_key)
    JOIN (SELECT revenue_key, month_roll, ytd_helper FROM monthly) USING (revenue_key)
    GROUP BY revenue_key, customer_key, product_key, revenue_type, customer, p.product, other, month_roll, ytd_helper
),
lagged AS (
    SELECT a.*, [lag(a.arr, 1, 0) OVER w, lag(a.arr, 3, 0) OVER w, lag(a.arr, 12, 0) OVER w, coalesce(b.arr, 0)] AS priors
    FROM copies a
    LEFT JOIN copies b
        ON (b.customer_key, b.product_key, b.month_roll) = (a.customer_key, a.product_key, (a.month_roll - to_months(a.ytd_helper))::DATE)
    WINDOW w AS (PARTITION BY a.revenue_key ORDER BY a.month_roll, a.copy, coalesce(b.arr, 0))
),
period_rows AS (
    SELECT *, if(revenue_type IS NULL, 0, sum(arr - prior) OVER (PARTITION BY buyer, product, revenue_type, month_roll, period_type)) AS peers
    FROM (SELECT *, unnest(['lm', 'l3m', 'ltm', 'ytd']) AS period_type, unnest(priors) AS prior FROM lagged)
),
customer_rows AS (
    SELECT revenue_key, month_roll, period_type, n, buyer,
           if(period_type = 'lm', month_roll = joined, datediff('month', joined, month_roll) < n) AS is_new,
           datediff('month', churned, month_roll) BETWEEN 0 AND n - 1 AS is_churned,
           datediff('month', joined, month_roll) >= n AND month_roll < churned AS is_existing
    FROM (SELECT *, unnest(['lm', 'l3m', 'ltm', 'ytd']) AS period_type, unnest([1, 3, 12, ytd_helper]) AS n FROM copies)
    JOIN buyer_terms USING (buyer)
    WHERE list_count(buyer) = 9
),
complete_terms AS (FROM holding_terms WHERE list_count(buyer || product) = 11),
product_rows AS (
    SELECT revenue_key, month_roll, period_type,
           is_existing AND datediff('month', dropped, month_roll) BETWEEN 0 AND n - 1 AS is_dropped,
           is_existing AND datediff('month', started, month_roll) >= n AND month_roll < dropped AS is_kept
    FROM copies JOIN complete_terms USING (buyer, product) JOIN customer_rows USING (revenue_key, month_roll, buyer)
),
joined_rows AS (
    SELECT revenue_key, month_roll, period_type, buyer[1] AS customer, arr, if(period_type = 'lm', arr, prior) AS measure,
           peers, started, is_new, is_existing, is_kept
    FROM period_rows JOIN complete_terms USING (buyer, product)
    JOIN (SELECT * EXCLUDE (buyer) FROM customer_rows) USING (revenue_key, month_roll, period_type)
    JOIN product_rows USING (revenue_key, month_roll, period_type)
),
neighbours AS (
    SELECT *, max(if(paid, month_roll, NULL)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           if(all_new, NULL, min(if(paid, month_roll, NULL)) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)) AS after
    FROM (
        SELECT customer, month_roll, period_type, sum(arr) AS total_arr, sum(measure) AS total,
               bool_or(measure <> 0) AS paid, bool_and(is_new) AS all_new
        FROM joined_rows GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY customer, period_type ORDER BY month_roll)
),
states AS (
    SELECT g.customer, g.month_roll, g.period_type,
           g.total_arr = 0 AND coalesce(datediff('month', lm.before, lm.after) NOT IN (1, 2, 4), false) AS away,
           g.total_arr <> 0 AND (g.period_type = 'lm' OR g.total = 0)
               AND coalesce(datediff('month', g.before, if(g.period_type = 'lm', g.month_roll, g.after)) NOT IN (1, 2, 4), false) AS back
    FROM neighbours g JOIN (FROM neighbours WHERE period_type = 'lm') lm USING (customer, month_roll)
),
event_rows AS (
    SELECT revenue_key, month_roll, period_type, away,
           NOT (away OR back) AND is_existing AND if(period_type = 'lm', month_roll = started, NOT is_kept) AS cross_sold,
           NOT (away OR back) AND is_kept AND peers > 0 AS upsold, NOT (away OR back) AND is_kept AND peers < 0 AS downsold
    FROM joined_rows JOIN states USING (customer, month_roll, period_type)
),
bridge_rows AS (
    SELECT revenue_key, month_roll, period_type, bop_arr, eop_arr, volume,
           if(is_new, arr, 0) AS new_customer, if(cross_sold, arr, 0) AS cross_sell,
           if(is_churned, -prior, 0) AS customer_churn, if(is_dropped AND NOT away, -prior, 0) AS product_churn,
           if(upsold, arr - prior, 0) AS upsell, if(downsold, arr - prior, 0) AS downsell,
           bop_arr + customer_churn + product_churn + downsell AS grr, grr + upsell + cross_sell AS nrr
    FROM (SELECT revenue_key, month_roll, period_type, arr, prior FROM period_rows)
    JOIN customer_rows USING (revenue_key, month_roll, period_type)
    JOIN product_rows USING (revenue_key, month_roll, period_type)
    JOIN event_rows USING (revenue_key, month_roll, period_type)
    JOIN (SELECT revenue_key, month_roll, arr AS eop_arr, volume FROM copies) USING (revenue_key, month_roll)
    JOIN (SELECT revenue_key, month_roll, period_type, prior AS bop_arr FROM period_rows) USING (revenue_key, month_roll, period_type)
)
SELECT revenue_key, month_roll, period_type, count(*)::DECIMAL(38) AS warehouse_rows,
       sum(COLUMNS(* EXCLUDE (revenue_key, month_roll, period_type, volume))), sum(volume)::DECIMAL(38) AS volume,
       false AS overflowed
FROM (SELECT revenue_key, month_roll, period_type, ${bridge_amounts}, volume FROM bridge_rows)
GROUP BY revenue_key, month_roll, period_type
