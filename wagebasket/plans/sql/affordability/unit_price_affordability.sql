SELECT year, food_category_code, base_unit,
       price / 100 * parts / food_price_value AS unit_price,
       wage / 100 / unit_price AS units_affordable
FROM yearly_prices
JOIN wage_level USING (year)
JOIN food_list USING (food_category_code)
JOIN (VALUES ('kg', 'kg', 1), ('g', 'kg', 1000), ('l', 'l', 1), ('ml', 'l', 1000), ('ks', 'ks', 1))
    AS units (unit, base_unit, parts) ON unit = lower(trim(food_price_unit, ' '))
WHERE price > 0 AND isfinite(food_price_value) AND food_price_value > 0
