-- Select list: a billing line under the standard mapping, with its groups of columns as lists.
[customer_name, customer_sector, customer_size, customer_type, is_organic, anon_customer_size,
 anon_sic_section, client_business_type, company_size] AS buyer,
[service_line, subservice] AS product,
buyer || [customer_name, region, is_recurring] || product || [entity_id::VARCHAR, entity] AS dims,
is_recurring AS revenue_type,
${readable_month} AS month,
revenue
