SELECT price_id, date_from, category_code AS food_category_code, value::DOUBLE AS value,
       region_code, year(date_from)::INTEGER AS year
FROM prices
WHERE date_from IS NOT NULL
