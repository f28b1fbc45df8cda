WITH ${standard_model}
SELECT ${named_customer_levels}, ${named_product_levels}, revenue_type, month_roll, period_type,
       arr::DECIMAL(18,2) AS arr, prior_arr::DECIMAL(18,2) AS prior_arr, volume, prior_volume, change::DECIMAL(18,2) AS sum_arr_delta,
       by_price AS abs_price_delta, by_volume AS abs_volume_delta, (by_price <> 0)::INT AS price_change,
       (by_volume <> 0)::INT AS volume_change, by_price / nullif(change, 0) AS percentage_price_change
FROM effects
