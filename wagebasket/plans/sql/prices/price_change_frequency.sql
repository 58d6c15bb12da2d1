WITH months AS (
    SELECT food_category_code, month_start, round(sum(cents) / count(*))::BIGINT AS price
    FROM quotes WHERE region_code IS NULL AND cents > 0 GROUP BY ALL
)
SELECT food_category_code, count(*) AS month_count,
       count(*) FILTER (n.price > o.price) AS rise_count,
       count(*) FILTER (n.price < o.price) AS fall_count,
       round(10000 * (rise_count + fall_count) / month_count) / 100 AS change_frequency_pct,
       round(sum(round(10000 * abs(n.price - o.price) / o.price))
             / nullif(rise_count + fall_count, 0)) / 100 AS mean_change_size_pct
FROM months n JOIN months o USING (food_category_code)
WHERE o.month_start = n.month_start - INTERVAL 1 MONTH
GROUP BY food_category_code
