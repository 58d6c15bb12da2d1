SELECT year, region_code, round(sum(price) / count(price))::BIGINT / 100 AS avg_price
FROM (
    SELECT year, region_code, food_category_code, round(sum(cents) / count(cents))::BIGINT AS price
    FROM quotes WHERE region_code IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
