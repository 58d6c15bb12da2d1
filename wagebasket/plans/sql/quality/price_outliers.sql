SELECT price_id, date_from, category_code, region_code, cents / 100 AS value,
       usual / 100 AS median_value,
       CASE WHEN cents <= 0 THEN 'not_positive'
            WHEN cents > 3 * usual THEN 'high'
            WHEN 3 * cents < usual THEN 'low' END AS reason
FROM quotes
LEFT JOIN (
    SELECT category_code, year, median(cents) AS usual FROM quotes WHERE cents > 0 GROUP BY ALL
) USING (category_code, year)
WHERE reason IS NOT NULL
