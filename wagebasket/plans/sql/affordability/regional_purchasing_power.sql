SELECT year, region_code, food_category_code, wage / 100 AS avg_national_wage,
       price / 100 AS avg_price, round(wage / nullif(price, 0))::BIGINT AS quantity_affordable
FROM (
    SELECT year, region_code, food_category_code, round(sum(cents) / count(cents))::BIGINT AS price
    FROM quotes JOIN food_list USING (food_category_code)
    WHERE is_staple AND region_code IS NOT NULL
    GROUP BY ALL
)
JOIN wage_level USING (year)
