WITH ${standard_model}
SELECT revenue_key, ${dimension_keys}, ${named_dimensions}, month, revenue, mrr, volume FROM core
