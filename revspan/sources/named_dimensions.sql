-- Select list: the sixteen standard dimensions in mapping order.
${named_customer_levels}, dims[10] AS customer_name, dims[11] AS customer_region, revenue_type,
${named_product_levels}, dims[15] AS other_dim_1, dims[16] AS other_dim_2
