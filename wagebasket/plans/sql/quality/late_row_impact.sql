SELECT year, food_category_code, late_rows, early / 100 AS early_price, price / 100 AS final_price,
       round(10000 * (price - early) / nullif(early, 0))::BIGINT / 100 AS revision_pct
FROM (
    SELECT year, food_category_code, count(*) FILTER (is_late) AS late_rows,
           round(sum(cents) FILTER (NOT is_late) / count(cents) FILTER (NOT is_late))::BIGINT
               AS early
    FROM (SELECT *, loaded_at >= make_date(year + 1, 2, 1) AS is_late FROM quotes)
    WHERE region_code IS NULL
    GROUP BY ALL
)
JOIN yearly_prices USING (year, food_category_code)
WHERE late_rows > 0
