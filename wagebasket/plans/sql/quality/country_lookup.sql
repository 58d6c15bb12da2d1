SELECT country FROM economies WHERE contains(country, 'Czech') GROUP BY country
