WITH ${standard_model}
SELECT revenue_key, ${dimension_keys}, month_roll, period_type, ${bridge_amounts}, volume FROM bridge
