SELECT month_roll, year(month_roll)::INT AS year, month(month_roll)::INT AS month_no,
       strftime(month_roll, '%b') AS month_name, 'Q' || quarter(month_roll) AS quarter,
       upper(strftime(month_roll, '%b-%y')) AS mmm_yy
FROM (${core_calendar})
