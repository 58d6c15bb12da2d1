SELECT c.year, n.price / 100 AS avg_national_price, n.wage / 100 AS avg_national_wage,
       o.year AS prev_year, o.price / 100 AS prev_avg_national_price,
       o.wage / 100 AS prev_avg_national_wage
FROM comparable c
JOIN levels n ON n.year = c.year
LEFT JOIN levels o ON o.year = c.year_before
