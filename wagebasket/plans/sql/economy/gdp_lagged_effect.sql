SELECT lag_years, year, gdp_bp / 100 AS gdp_growth_pct, wage_bp / 100 AS wage_growth_pct,
       price_bp / 100 AS price_growth_pct
FROM lagged_effects
