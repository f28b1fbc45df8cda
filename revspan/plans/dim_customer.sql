SELECT DISTINCT COLUMNS('customer') FROM (${core_revenue})
