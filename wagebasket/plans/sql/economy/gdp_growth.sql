SELECT country, year, gdp::DOUBLE AS gdp, gdp_before::DOUBLE AS prev_gdp,
       gdp_bp / 100 AS gdp_growth_pct
FROM gdp_steps
