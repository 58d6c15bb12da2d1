WITH ranked AS (
    SELECT year, cents, row_number() OVER (PARTITION BY year ORDER BY cents) AS place,
           count(*) OVER (PARTITION BY year) AS n
    FROM wage_rows WHERE cents > 0
),
measured AS (
    SELECT year, n AS report_count,
           round(1000000 * sum((2 * place - n - 1) * cents) / (n * sum(cents))) / 10000 AS wage_gini
    FROM ranked GROUP BY year, n
)
SELECT measured.*, gini AS published_gini FROM measured LEFT JOIN home USING (year)
