SELECT customer_key, sum(booked)::DECIMAL(18,2) AS revenue, sum(seen)::DECIMAL(18,2) AS monthly_revenue
FROM (${mrr_through_star}) GROUP BY customer_key HAVING sum(booked) <> sum(seen)
