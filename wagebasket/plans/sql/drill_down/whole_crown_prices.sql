SELECT food_category_code, year, round(sum(cents) / count(cents))::BIGINT / 100 AS avg_price,
       round(sum(cents) / (100 * count(cents)))::BIGINT AS whole_crowns
FROM quotes
WHERE region_code IS NULL
GROUP BY ALL
