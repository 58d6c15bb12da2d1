SELECT year(min(date_from))::INTEGER AS first_year, year(max(date_from))::INTEGER AS last_year
FROM prices
