SELECT DISTINCT COLUMNS('other') FROM (${core_revenue})
