SELECT country, capital_city, count(*) AS row_count FROM european GROUP BY ALL
