-- Select list: the nine customer levels in the list "buyer".
buyer[1] AS customer_level_1, buyer[2] AS customer_level_2, buyer[3] AS customer_level_3,
buyer[4] AS customer_level_4, buyer[5] AS customer_level_5, buyer[6] AS customer_level_6,
buyer[7] AS customer_level_7, buyer[8] AS customer_level_8, buyer[9] AS customer_level_9
