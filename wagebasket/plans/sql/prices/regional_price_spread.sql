SELECT year, food_category_code, count(*) AS region_count,
       first(region_code ORDER BY price, region_code) AS cheapest_region,
       min(price) / 100 AS min_price,
       first(region_code ORDER BY price DESC, region_code) AS dearest_region,
       max(price) / 100 AS max_price,
       round(10000 * (max(price) - min(price)) / min(price)) / 100 AS spread_pct
FROM (
    SELECT year, food_category_code, region_code, round(sum(cents) / count(*))::BIGINT AS price
    FROM quotes WHERE cents > 0 AND region_code IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
