SELECT year, wage / 100 AS avg_national_wage FROM levels
