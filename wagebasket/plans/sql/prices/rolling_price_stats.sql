SELECT DISTINCT food_category_code, region_code, date_from, count(*) OVER weeks AS quote_count,
       round(sum(cents) OVER weeks / count(*) OVER weeks) / 100 AS avg_price,
       min(cents) OVER weeks / 100 AS min_price, max(cents) OVER weeks / 100 AS max_price
FROM quotes
WHERE cents > 0
WINDOW weeks AS (
    PARTITION BY food_category_code, region_code ORDER BY date_from
    RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND CURRENT ROW
)
