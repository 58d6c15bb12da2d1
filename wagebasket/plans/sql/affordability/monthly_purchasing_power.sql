WITH months AS (
    SELECT food_category_code, month_start, round(sum(cents) / count(*))::BIGINT AS price
    FROM quotes WHERE region_code IS NULL AND cents > 0 GROUP BY ALL
),
quarters AS (
    SELECT last_day(make_date(year, 3 * quarter, 1)) AS quarter_end,
           round(sum(cents) / count(*))::BIGINT AS wage
    FROM reports
    WHERE value_type_code = 1 AND industry_branch_code IS NULL AND quarter BETWEEN 1 AND 4
      AND cents > 0
    GROUP BY ALL
)
SELECT food_category_code, month_start, price / 100 AS avg_price, wage / 100 AS avg_wage,
       round(wage / price)::BIGINT AS quantity_affordable
FROM months ASOF LEFT JOIN quarters ON month_start > quarter_end
