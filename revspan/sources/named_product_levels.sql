-- Select list: the two product levels in the list "product".
product[1] AS product_level_1, product[2] AS product_level_2
