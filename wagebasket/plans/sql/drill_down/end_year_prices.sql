SELECT year, food_category_code, price / 100 AS avg_price
FROM yearly_prices
WHERE year IN ((SELECT min(year) FROM comparable), (SELECT max(year) FROM comparable))
