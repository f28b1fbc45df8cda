-- Expression: the first day of the month that the text column "month" names, if it is readable.
date_trunc('month', CASE
    WHEN regexp_full_match(month, '\d\d-\d\d-\d{4}') AND right(month, 4) <> '0000' THEN try_strptime(month, '%d-%m-%Y')
    WHEN regexp_full_match(month, '\d{4}-\d\d-\d\d') AND left(month, 4) <> '0000' THEN try_strptime(month, '%Y-%m-%d')
END)::DATE
