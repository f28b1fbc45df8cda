SELECT DISTINCT COLUMNS('product') FROM (${core_revenue})
