WITH ${standard_model}
SELECT revenue_key AS monthly_revenue_key, ${dimension_keys}, ${named_dimensions}, month_roll, mrr, volume, ytd_helper, arr
FROM monthly
