WITH ${standard_model},
terms AS (SELECT buyer[1] AS customer, joined, churned FROM buyer_terms)
${revenue_report_rows}
