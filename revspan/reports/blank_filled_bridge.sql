SELECT filled.*, (filled.eop_arr - coalesce(standard.eop_arr, 0))::DECIMAL(18,2) AS recovered_arr
FROM (
    WITH blanked AS (
        SELECT list_transform(dims, lambda v: coalesce(v, '')) AS dims, month, revenue FROM (SELECT ${standard_columns} FROM billing_lines)
    ),
    model_lines AS (SELECT *, dims[1:9] AS buyer, dims[12] AS revenue_type, dims[13:14] AS product, 1 AS volume FROM blanked),
    fiscal_year AS (SELECT 4 AS start_month),
    ${model_steps}
    SELECT period_type, month_roll, count(*) AS segments, ${summed_bridge_amounts} FROM bridge GROUP BY ALL
) filled
LEFT JOIN (${bridge_totals}) standard USING (period_type, month_roll)
