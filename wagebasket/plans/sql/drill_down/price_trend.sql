SELECT year, food_category_code, change_bp / 100 AS yoy_change_pct,
       CASE sign(change_bp) WHEN -1 THEN 'Pokles' WHEN 0 THEN 'Beze změny' ELSE 'Nárůst' END
           AS trend
FROM price_steps
WHERE change_bp IS NOT NULL
