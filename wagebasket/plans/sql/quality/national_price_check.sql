SELECT food_category_code, year, count(*) AS dates_compared,
       count(*) FILTER (price < low) AS dates_below, count(*) FILTER (price > high) AS dates_above
FROM (
    SELECT food_category_code, year, date_from, sum(cents) / count(*) AS price
    FROM quotes WHERE region_code IS NULL AND cents IS NOT NULL GROUP BY ALL
)
JOIN (
    SELECT food_category_code, date_from, min(cents) AS low, max(cents) AS high
    FROM quotes WHERE region_code IS NOT NULL AND cents IS NOT NULL GROUP BY ALL
) USING (food_category_code, date_from)
GROUP BY ALL
