SELECT food_category_name, growth_bp / 100 AS avg_annual_growth_pct
FROM food_growth JOIN food_list USING (food_category_code)
