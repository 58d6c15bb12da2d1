SELECT food_category_code, min(year) AS first_year, max(year) AS last_year,
       arg_min(price, year) / 100 AS first_price, arg_max(price, year) / 100 AS last_price,
       pow(last_price / first_price, 1 / (last_year - first_year)) AS annual_factor
FROM yearly_prices
WHERE price > 0
GROUP BY food_category_code
HAVING count(*) > 1
