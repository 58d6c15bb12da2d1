WITH known AS (
    SELECT 'wage' AS series_kind, industry_branch_code AS series_key, year
    FROM wage_rows WHERE cents IS NOT NULL
    UNION
    SELECT 'price', food_category_code, year
    FROM quotes WHERE region_code IS NULL AND cents IS NOT NULL
    UNION
    SELECT 'gdp', country, year FROM economies WHERE gdp IS NOT NULL
)
SELECT series_kind, series_key, year + 1 AS from_year,
       lead(year) OVER (PARTITION BY series_kind, series_key ORDER BY year) - 1 AS to_year,
       to_year - year AS missing_years
FROM known
QUALIFY missing_years > 0
