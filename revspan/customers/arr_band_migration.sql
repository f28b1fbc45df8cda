WITH ${customer_arr_grid},
banded AS (
    SELECT *, CASE WHEN arr <= 0 THEN 0 WHEN arr < 10000 THEN 1 WHEN arr < 100000 THEN 2 WHEN arr < 1000000 THEN 3 ELSE 4 END AS band FROM grid
)
SELECT now.month, was.band AS from_band, now.band AS to_band, count(*) AS customers,
       sum(was.arr)::DECIMAL(18,2) AS bop_arr, sum(now.arr)::DECIMAL(18,2) AS eop_arr
FROM banded now JOIN banded was ON was.customer_name = now.customer_name AND was.month + INTERVAL 12 MONTH = now.month
WHERE was.band + now.band > 0
GROUP BY ALL
