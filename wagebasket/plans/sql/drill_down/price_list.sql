SELECT year, food_category_name, food_category_code, price / 100 AS avg_price
FROM yearly_prices JOIN food_list USING (food_category_code)
