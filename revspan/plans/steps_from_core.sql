-- Common table expressions: the model, row by row, over core, fiscal_year (start_month) and settings (lags, supplies_mrr).
buyer_terms AS (
    SELECT buyer, min(month) AS joined, max(month) AS ended, (max(month) + INTERVAL 1 MONTH)::DATE AS churned
    FROM core WHERE mrr <> 0 GROUP BY buyer
),
holding_terms AS (
    SELECT buyer, product, min(month) AS started, max(month) AS ended,
           (max(max(month)) OVER (PARTITION BY buyer[1], product[1]) + INTERVAL 1 MONTH)::DATE AS dropped
    FROM core WHERE mrr <> 0 GROUP BY buyer, product
),
spine AS (
    SELECT revenue_key, dims, buyer, product, revenue_type,
           unnest(generate_series(opens, closes + INTERVAL 12 MONTH, INTERVAL 1 MONTH))::DATE AS month_roll
    FROM (
        SELECT *, min(month) OVER segment AS opens, max(month) OVER segment AS closes
        FROM core WHERE revenue <> 0
        WINDOW segment AS (PARTITION BY revenue_key)
        QUALIFY row_number() OVER (
            PARTITION BY revenue_key ORDER BY list_transform(dims, lambda v: coalesce('+' || v, '')) DESC) = 1
    )
),
monthly AS (
    SELECT s.*, coalesce(b.revenue, 0)::DECIMAL(18,2) AS revenue, coalesce(b.mrr, 0)::DECIMAL(18,2) AS mrr,
           coalesce(CASE WHEN revenue_type IN ('1', 'Recurring') OR NOT (SELECT supplies_mrr FROM settings) THEN 12 * b.mrr
                         WHEN month_roll <= max(if(b.mrr <> 0, month_roll, NULL)) OVER pair THEN sum(b.mrr) OVER last_year
                    END, 0)::DECIMAL(18,2) AS arr,
           coalesce(b.volume, 0)::BIGINT AS volume,
           ((month(month_roll) + 12 - (SELECT start_month FROM fiscal_year)) % 12 + 1)::INT AS ytd_helper
    FROM spine s
    LEFT JOIN (
        SELECT revenue_key, month AS month_roll, sum(revenue) AS revenue, sum(mrr) AS mrr, sum(volume) AS volume
        FROM core WHERE revenue <> 0 GROUP BY ALL
    ) b USING (revenue_key, month_roll)
    WINDOW pair AS (PARTITION BY coalesce(array_to_string(dims[1:11], ''), ''), concat(dims[13], dims[14])),
           last_year AS (PARTITION BY revenue_key ORDER BY month_roll ROWS 11 PRECEDING)
),
compared AS (
    SELECT m.*, coalesce(p.arr, 0) AS prior_arr, coalesce(p.volume, 0) AS prior_volume,
           (m.arr - coalesce(p.arr, 0))::DECIMAL(18,2) AS change,
           list_count(m.buyer || m.product) = len(m.buyer || m.product) AS has_levels
    FROM (SELECT monthly.*, unnest(['lm', 'l3m', 'ltm', 'ytd']) AS period_type, unnest(lags || [ytd_helper]) AS n
          FROM monthly, settings) m
    LEFT JOIN monthly p ON p.revenue_key = m.revenue_key AND p.month_roll = (m.month_roll - to_months(m.n))::DATE
),
periods AS (
    SELECT *, if(has_levels AND revenue_type IS NOT NULL,
                 sum(change) OVER (PARTITION BY buyer, product, revenue_type, month_roll, period_type),
                 NULL)::DECIMAL(18,2) AS peer_change
    FROM compared
),
customer_states AS (
    SELECT p.*,
           if(period_type = 'lm', month_roll = joined, datediff('month', joined, month_roll) < n) AS is_new,
           datediff('month', churned, month_roll) BETWEEN 0 AND n - 1 AS is_churned,
           datediff('month', joined, month_roll) >= n AND month_roll < churned AS is_existing
    FROM periods p JOIN buyer_terms USING (buyer)
    WHERE list_count(buyer) = len(buyer)
),
product_states AS (
    SELECT c.*, started,
           is_existing AND datediff('month', dropped, month_roll) BETWEEN 0 AND n - 1 AS is_dropped,
           is_existing AND datediff('month', started, month_roll) >= n AND month_roll < dropped AS is_kept
    FROM customer_states c JOIN holding_terms USING (buyer, product)
    WHERE has_levels
),
customer_months AS (
    SELECT buyer[1] AS customer, month_roll, period_type, sum(arr) AS total_arr, bool_and(is_new) AS all_new,
           sum(if(period_type = 'lm', arr, prior_arr)) AS total, bool_or(if(period_type = 'lm', arr, prior_arr) <> 0) AS paid
    FROM product_states GROUP BY ALL
),
gaps AS (
    SELECT a.customer, a.month_roll, a.period_type, a.total_arr, a.total,
           max(b.month_roll) FILTER (b.month_roll < a.month_roll) AS before,
           min(b.month_roll) FILTER (b.month_roll > a.month_roll AND NOT a.all_new) AS after
    FROM customer_months a
    LEFT JOIN (FROM customer_months WHERE paid) b USING (customer, period_type)
    GROUP BY a.customer, a.month_roll, a.period_type, a.total_arr, a.total
),
pauses AS (
    SELECT g.customer, g.month_roll, g.period_type,
           coalesce(if(g.total_arr = 0, datediff('month', lm.before, lm.after) - 1, 0), 0) AS away_for,
           coalesce(CASE WHEN g.total_arr = 0 THEN 0
                         WHEN g.period_type = 'lm' THEN datediff('month', g.before, g.month_roll) - 1
                         WHEN g.total = 0 THEN datediff('month', g.before, g.after) - 1 END, 0) AS back_after
    FROM gaps g JOIN (FROM gaps WHERE period_type = 'lm') lm USING (customer, month_roll)
),
flagged AS (
    SELECT s.*, away_for = 2 AS deactivated, away_for > 3 AS lapsed, back_after = 2 AS reactivated, back_after > 3 AS won_back,
           NOT (deactivated OR lapsed OR reactivated OR won_back) AS steady,
           steady AND is_existing AND if(s.period_type = 'lm', s.month_roll = started, NOT is_kept) AS cross_sold,
           steady AND is_kept AND coalesce(peer_change > 0, false) AS upsold,
           steady AND is_kept AND coalesce(peer_change < 0, false) AS downsold
    FROM product_states s
    JOIN pauses p ON p.customer = s.buyer[1] AND p.month_roll = s.month_roll AND p.period_type = s.period_type
),
bridge AS (
    SELECT *, prior_arr AS bop_arr, arr AS eop_arr,
           if(is_new, arr, 0) AS new_customer, if(cross_sold, arr, 0) AS cross_sell,
           if(reactivated, arr, 0) AS reactivation, if(won_back, arr, 0) AS winback,
           if(is_churned, -prior_arr, 0) AS customer_churn,
           if(is_dropped AND NOT deactivated AND NOT lapsed, -prior_arr, 0) AS product_churn,
           if(deactivated, -prior_arr, 0) AS deactivation, if(lapsed, -prior_arr, 0) AS intermittent_churn,
           if(upsold, change, 0) AS upsell, if(downsold, change, 0) AS downsell,
           (prior_arr + customer_churn + product_churn + downsell)::DECIMAL(18,2) AS grr,
           (grr + upsell + cross_sell)::DECIMAL(18,2) AS nrr
    FROM flagged
),
effects AS (
    SELECT *, arr - prior_arr AS change,
           if(volume * prior_volume = 0, 0, (arr * prior_volume - prior_arr * volume)::DOUBLE / prior_volume) AS by_price,
           if(volume * prior_volume = 0, change::DOUBLE, ((volume - prior_volume) * prior_arr)::DOUBLE / prior_volume) AS by_volume
    FROM (
        SELECT buyer, product, revenue_type, month_roll, period_type, sum(arr) AS arr, sum(prior_arr) AS prior_arr,
               sum(volume)::BIGINT AS volume, sum(prior_volume)::BIGINT AS prior_volume
        FROM compared GROUP BY ALL
    )
),
split_bridge AS (
    SELECT b.*,
           if(upsell = 0, 0, upsell * by_price / e.change) AS upsell_price,
           if(upsell = 0, 0, upsell * by_volume / e.change) AS upsell_volume,
           if(downsell = 0, 0, downsell * by_price / e.change) AS downsell_price,
           if(downsell = 0, 0, downsell * by_volume / e.change) AS downsell_volume
    FROM bridge b LEFT JOIN effects e USING (buyer, product, revenue_type, month_roll, period_type)
)
