SELECT year, food_category_code, price / 100 AS avg_price, lag(year) OVER years AS prev_year,
       lag(price) OVER years / 100 AS prev_avg_price
FROM yearly_prices
WHERE price > 0
WINDOW years AS (PARTITION BY food_category_code ORDER BY year)
