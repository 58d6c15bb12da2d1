WITH inhabited AS (
    SELECT DISTINCT country, year, (gdp::DECIMAL(38, 2) * 100)::HUGEINT AS cents, population
    FROM european WHERE population > 0
)
SELECT country, year, round(cents / population)::BIGINT / 100 AS gdp_per_head,
       (rank() OVER (PARTITION BY year ORDER BY round(cents / population) DESC))::INTEGER
           AS wealth_rank,
       round(sum(cents) OVER whole_year / sum(population) OVER whole_year)::BIGINT / 100
           AS europe_gdp_per_head
FROM inhabited
WINDOW whole_year AS (PARTITION BY year)
