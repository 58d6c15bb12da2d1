SELECT year, price / 100 AS avg_national_price, wage / 100 AS avg_national_wage FROM levels
