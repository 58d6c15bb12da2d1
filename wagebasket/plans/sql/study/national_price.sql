SELECT year, price / 100 AS avg_national_price FROM levels
