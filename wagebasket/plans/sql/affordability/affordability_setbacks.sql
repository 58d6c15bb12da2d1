WITH bought AS (
    SELECT year, food_category_code, round(wage / nullif(price, 0))::BIGINT AS packs
    FROM yearly_prices JOIN wage_level USING (year) WHERE packs > 0
),
falls AS (
    SELECT DISTINCT ON (food_category_code, n.year)
           food_category_code, round(10000 * (n.packs - o.packs) / o.packs)::BIGINT AS setback_bp,
           n.year AS low_year, o.year AS peak_year, o.packs AS peak
    FROM bought n JOIN bought o USING (food_category_code)
    WHERE o.year < n.year AND o.packs > n.packs
    ORDER BY o.packs DESC, o.year DESC
)
SELECT DISTINCT ON (food_category_code)
       food_category_code, setback_bp / 100 AS setback_pct, low_year, peak_year,
       (SELECT min(year) FROM bought b
        WHERE b.food_category_code = f.food_category_code AND year > low_year AND packs >= peak)
           AS recovery_year
FROM falls f
ORDER BY setback_bp, low_year
