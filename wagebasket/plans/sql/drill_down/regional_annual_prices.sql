SELECT food_category_code, year, region_code,
       round(sum(cents) / count(cents))::BIGINT / 100 AS avg_price
FROM quotes
WHERE region_code IS NOT NULL
GROUP BY ALL
