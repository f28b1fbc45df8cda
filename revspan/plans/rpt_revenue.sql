WITH ${standard_model},
terms AS (SELECT buyer[1] AS customer, min(joined) AS joined, max(churned) AS churned FROM buyer_terms GROUP BY ALL)
${revenue_report_rows}
