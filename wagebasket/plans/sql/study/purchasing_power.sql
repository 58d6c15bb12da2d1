SELECT year, wage / 100 AS avg_monthly_wage_czk, food_category_name,
       price / 100 AS price_per_unit, food_price_unit, packs AS quantity_affordable
FROM end_year_packs
