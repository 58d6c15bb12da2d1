SELECT year, price / 100 AS avg_national_price, before / 100 AS prev_avg_national_price,
       round(10000 * (price - before) / nullif(before, 0))::BIGINT / 100 AS price_growth_pct
FROM (SELECT *, lag(price) OVER (ORDER BY year) AS before FROM price_level)
