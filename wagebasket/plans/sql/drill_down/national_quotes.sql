SELECT price_id, date_from, category_code AS food_category_code, value::DOUBLE AS value
FROM prices
WHERE date_from IS NOT NULL AND region_code IS NULL
