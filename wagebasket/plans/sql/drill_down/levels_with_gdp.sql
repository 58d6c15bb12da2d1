SELECT year, price / 100 AS avg_national_price, wage / 100 AS avg_national_wage, gdp / 100 AS gdp
FROM levels JOIN home USING (year)
WHERE home.gdp IS NOT NULL
