WITH months AS (
    SELECT food_category_code, region_code, month_start,
           round(sum(cents) / count(*))::BIGINT AS price
    FROM quotes WHERE cents > 0 GROUP BY ALL
)
SELECT n.food_category_code, n.region_code, n.month_start, n.price / 100 AS avg_price,
       round(10000 * (n.price - m.price) / m.price)::BIGINT / 100 AS mom_change_pct,
       round(10000 * (n.price - y.price) / y.price)::BIGINT / 100 AS yoy_change_pct
FROM months n
LEFT JOIN months m ON m.food_category_code = n.food_category_code
    AND m.region_code IS NOT DISTINCT FROM n.region_code
    AND m.month_start = n.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.food_category_code = n.food_category_code
    AND y.region_code IS NOT DISTINCT FROM n.region_code
    AND y.month_start = n.month_start - INTERVAL 12 MONTH
