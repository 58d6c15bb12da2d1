SELECT year, food_category_code, food_category_name, food_price_value, food_price_unit,
       price / 100 AS avg_price
FROM yearly_prices JOIN food_list USING (food_category_code)
