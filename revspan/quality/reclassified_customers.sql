WITH ${standard_model},
paid AS (SELECT buyer, month, (12 * sum(mrr))::DECIMAL(18,2) AS arr FROM core GROUP BY buyer, month)
SELECT was.buyer[1] AS customer_level_1, now.joined AS month,
       array_to_string(list_filter(range(2, 10), lambda level: was.buyer[level] IS DISTINCT FROM now.buyer[level]), ',') AS changed_levels,
       b.arr AS arr_before, a.arr AS arr_after
FROM buyer_terms was
JOIN buyer_terms now ON now.buyer[1] = was.buyer[1] AND now.joined = was.churned
JOIN paid b ON b.buyer IS NOT DISTINCT FROM was.buyer AND b.month = was.ended
JOIN paid a ON a.buyer IS NOT DISTINCT FROM now.buyer AND a.month = now.joined
