WITH gdp_rates AS (
    SELECT n.year, round(10000 * (n.gdp - o.gdp) / o.gdp) AS gdp_bp
    FROM home n JOIN home o ON o.year = n.year - 1
    WHERE n.gdp IS NOT NULL AND o.gdp <> 0
),
price_rates AS (
    SELECT n.food_category_code, n.year, round(10000 * (n.price - o.price) / o.price) AS price_bp
    FROM yearly_prices n
    JOIN yearly_prices o ON o.food_category_code = n.food_category_code AND o.year = n.year - 1
    WHERE n.price IS NOT NULL AND o.price <> 0
)
SELECT food_category_code, p.year - g.year AS lag_years, count(*) AS n,
       if(min(gdp_bp) < max(gdp_bp) AND min(price_bp) < max(price_bp),
          round(corr(gdp_bp, price_bp), 4) + 0, NULL) AS price_corr
FROM price_rates p JOIN gdp_rates g ON p.year - g.year IN (0, 1)
GROUP BY ALL
HAVING count(*) >= 3
