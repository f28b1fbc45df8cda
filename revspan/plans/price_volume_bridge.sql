WITH ${standard_model}
SELECT revenue_key, ${dimension_keys}, month_roll, period_type, ${bridge_amounts}, volume,
       upsell_price, upsell_volume, downsell_price, downsell_volume
FROM split_bridge
