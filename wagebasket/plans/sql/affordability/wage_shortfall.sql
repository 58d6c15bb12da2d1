SELECT year, food_category_code, base_year, needed / 100 AS needed_wage, count(*) AS report_count,
       count(*) FILTER (cents < needed) AS short_count,
       round(10000 * count(*) FILTER (cents < needed) / count(*)) / 100 AS short_pct
FROM (
    SELECT year, food_category_code, first(year) OVER years AS base_year,
           round(first(wage) OVER years::HUGEINT * price / first(price) OVER years) AS needed
    FROM yearly_prices JOIN wage_level USING (year)
    WHERE price > 0 AND wage > 0
    WINDOW years AS (PARTITION BY food_category_code ORDER BY year)
)
JOIN (SELECT year, cents FROM wage_rows WHERE cents > 0) USING (year)
GROUP BY year, food_category_code, base_year, needed
