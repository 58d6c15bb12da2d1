WITH pairs AS (
    SELECT year, food_category_code, n.price AS now, o.price AS before
    FROM (SELECT * FROM yearly_prices SEMI JOIN comparable USING (year)) n
    FULL JOIN (
        SELECT c.year, food_category_code, price
        FROM yearly_prices p JOIN comparable c ON p.year = c.year_before
    ) o USING (year, food_category_code)
),
years AS (
    SELECT year, count(now + before) AS matched, count(now) AS foods_now,
           count(before) AS foods_before,
           round(sum(now) / count(now)) AS all_now,
           round(sum(before) / count(before)) AS all_before,
           round(sum(now) FILTER (before IS NOT NULL) / count(now + before)) AS matched_now,
           round(sum(before) FILTER (now IS NOT NULL) / count(now + before)) AS matched_before
    FROM pairs GROUP BY ALL
)
SELECT year, matched AS matched_count, foods_now - matched AS entered_count,
       foods_before - matched AS left_count,
       round(10000 * (all_now - all_before) / nullif(all_before, 0))::BIGINT / 100
           AS price_growth_pct,
       round(10000 * (matched_now - matched_before) / nullif(matched_before, 0))::BIGINT / 100
           AS matched_growth_pct
FROM years
WHERE year > (SELECT min(year) FROM comparable)
