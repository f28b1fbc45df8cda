WITH ${standard_model}
SELECT month_roll, grouping(sector, region, family)::INT AS rolled_up,
       sector AS customer_level_2, region AS customer_region, family AS product_level_1,
       sum(bop_arr)::DECIMAL(18,2) AS bop_arr, sum(grr)::DECIMAL(18,2) AS grr,
       sum(nrr)::DECIMAL(18,2) AS nrr, sum(eop_arr)::DECIMAL(18,2) AS eop_arr,
       count(DISTINCT buyer[1]) FILTER (bop_arr <> 0) AS opening_customers,
       sum(grr)::DOUBLE / nullif(sum(bop_arr), 0) AS grr_rate, sum(nrr)::DOUBLE / nullif(sum(bop_arr), 0) AS nrr_rate
FROM (SELECT *, buyer[2] AS sector, dims[11] AS region, product[1] AS family FROM bridge WHERE period_type = 'ltm')
GROUP BY month_roll, CUBE (sector, region, family)
