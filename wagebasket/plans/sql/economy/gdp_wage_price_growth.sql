SELECT year, gdp::DOUBLE AS gdp, gdp_bp / 100 AS gdp_growth_pct,
       wage / 100 AS avg_national_wage,
       round(10000 * (wage - wage_before) / nullif(wage_before, 0))::BIGINT / 100
           AS wage_growth_pct,
       price / 100 AS avg_national_price,
       round(10000 * (price - price_before) / nullif(price_before, 0))::BIGINT / 100
           AS price_growth_pct
FROM (
    SELECT *, lag(wage) OVER years AS wage_before, lag(price) OVER years AS price_before
    FROM gdp_steps JOIN levels USING (year)
    WHERE country = 'Czech Republic' AND gdp_before IS NOT NULL
    WINDOW years AS (ORDER BY year)
)
