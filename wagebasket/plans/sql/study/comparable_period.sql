SELECT min(year) AS first_year, max(year) AS last_year FROM comparable
