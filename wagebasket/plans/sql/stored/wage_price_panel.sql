SELECT year, industry_branch_code, industry_branch_name, wage / 100 AS avg_wages,
       food_category_code, food_category_name, food_price_value, food_price_unit,
       price / 100 AS avg_price
FROM yearly_wages
JOIN yearly_prices USING (year)
JOIN industry_list USING (industry_branch_code)
JOIN food_list USING (food_category_code)
