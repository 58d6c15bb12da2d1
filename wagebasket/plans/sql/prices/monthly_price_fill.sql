WITH months AS (
    SELECT food_category_code,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM monthly_prices GROUP BY food_category_code
)
SELECT m.food_category_code, m.month_start,
       o.price + (n.price - o.price) * date_diff('month', o.month_start, m.month_start)
           / greatest(date_diff('month', o.month_start, n.month_start), 1) AS price,
       o.month_start <> m.month_start AS is_filled
FROM months m
ASOF JOIN monthly_prices o
    ON m.food_category_code = o.food_category_code AND m.month_start >= o.month_start
ASOF JOIN monthly_prices n
    ON m.food_category_code = n.food_category_code AND m.month_start <= n.month_start
