SELECT * FROM (
    SELECT 'payroll' AS table_name, payroll_id::VARCHAR AS key_text, count(*) AS row_count,
           count(DISTINCT t) AS version_count
    FROM payroll t GROUP BY payroll_id
    UNION ALL
    SELECT 'prices', price_id::VARCHAR, count(*), count(DISTINCT t) FROM prices t GROUP BY price_id
    UNION ALL
    SELECT 'economies', country || '|' || year, count(*), count(DISTINCT t)
    FROM economies t GROUP BY country, year
    UNION ALL
    SELECT 'countries', country, count(*), count(DISTINCT t) FROM countries t GROUP BY country
)
WHERE row_count > 1
