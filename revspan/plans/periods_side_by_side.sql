-- A last common table expression and the query on it: the four periods as columns.
long AS (
    SELECT revenue_key AS period_revenue_key, ${dimension_keys}, ${named_dimensions}, month_roll, mrr, arr, volume,
           period_type, prior_arr, change, peer_change
    FROM periods
)
SELECT COLUMNS('_key$|^customer_|^product_|^other_'), month_roll, mrr, arr, volume,
       lm_prior AS arr_lm, l3m_prior AS arr_l3m, ltm_prior AS arr_ltm, ytd_prior AS arr_ytd,
       lm_own AS arr_lm_delta, l3m_own AS arr_l3m_delta, ltm_own AS arr_ltm_delta, ytd_own AS arr_ytd_delta,
       lm_peers AS sum_arr_lm_delta, l3m_peers AS sum_arr_l3m_delta, ltm_peers AS sum_arr_ltm_delta, ytd_peers AS sum_arr_ytd_delta
FROM long PIVOT (max(prior_arr) AS prior, max(change) AS own, max(peer_change) AS peers FOR period_type IN ('lm', 'l3m', 'ltm', 'ytd'))
