WITH complete_years AS (
    SELECT food_category_code, year(month_start) AS year, avg(price) AS level
    FROM monthly_prices GROUP BY ALL HAVING count(*) = 12
)
SELECT food_category_code, month(month_start)::INTEGER AS month_of_year, count(*) AS year_count,
       avg(price / level) AS seasonal_index
FROM monthly_prices JOIN complete_years USING (food_category_code)
WHERE year(month_start) = year
GROUP BY ALL
