SELECT year, food_category_code, food_category_name, price / 100 AS avg_price,
       price_before / 100 AS prev_avg_price, change_bp / 100 AS yoy_change_pct
FROM price_steps JOIN food_list USING (food_category_code)
