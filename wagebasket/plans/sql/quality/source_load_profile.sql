WITH cells AS (
    SELECT 'payroll' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payroll)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'industries', * FROM industries UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prices', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM prices)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'categories', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM categories)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'economies', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM economies)
    UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'countries', * FROM countries UNPIVOT (text FOR column_name IN (COLUMNS(*)))
),
sizes (table_name, row_count) AS (
    VALUES ('payroll', (SELECT count(*) FROM payroll)),
           ('industries', (SELECT count(*) FROM industries)),
           ('prices', (SELECT count(*) FROM prices)),
           ('categories', (SELECT count(*) FROM categories)),
           ('economies', (SELECT count(*) FROM economies)),
           ('countries', (SELECT count(*) FROM countries))
)
SELECT table_name, column_name, row_count, row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       count(*) FILTER (text = '' OR text <> trim(text, ' ')) AS padded_count
FROM sizes
JOIN information_schema.columns USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count
