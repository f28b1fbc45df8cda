WITH ${standard_model}
SELECT unnest(generate_series(min(month), max(month) + INTERVAL 12 MONTH, INTERVAL 1 MONTH))::DATE AS month_roll FROM core
