-- Select list: the three dimension keys of the standard mapping.
md5(coalesce(array_to_string(dims[1:11], ''), '')) AS customer_key,
md5(concat(dims[13], dims[14])) AS product_key,
md5(concat(dims[15], dims[16])) AS other_key
