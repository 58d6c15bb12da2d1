SELECT year, food_category_name, food_price_unit, price / 100 AS avg_price FROM staple_prices
