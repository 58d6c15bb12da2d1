SELECT country, capital_city, currency_name, region_in_world, year, gdp::DOUBLE AS gdp, gini,
       population, taxes
FROM european
