SELECT DISTINCT year(date_from)::INTEGER AS year, category_code AS food_category_code
FROM prices
WHERE date_from IS NOT NULL
