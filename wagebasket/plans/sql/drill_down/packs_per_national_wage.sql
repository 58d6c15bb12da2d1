SELECT year, food_category_code, round(wage / nullif(price, 0))::BIGINT AS quantity_affordable
FROM yearly_prices JOIN wage_level USING (year)
