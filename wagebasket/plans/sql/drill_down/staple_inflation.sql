WITH staple_level AS (
    SELECT year, round(sum(price) / count(price))::BIGINT AS level
    FROM yearly_prices JOIN food_list USING (food_category_code) WHERE is_staple GROUP BY ALL
)
SELECT year, level / 100 AS avg_national_price, before / 100 AS prev_avg_national_price,
       round(10000 * (level - before) / nullif(before, 0))::BIGINT / 100 AS price_growth_pct
FROM (SELECT *, lag(level) OVER (ORDER BY year) AS before FROM staple_level)
