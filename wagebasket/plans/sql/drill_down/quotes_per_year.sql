SELECT year(date_from)::INTEGER AS year, count(*) AS quote_count,
       count(*) - count(region_code) AS national_count
FROM prices
WHERE date_from IS NOT NULL
GROUP BY ALL
