-- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
WITH unlisted AS (
    SELECT country, count(DISTINCT year) AS year_count
    FROM economies ANTI JOIN countries USING (country) GROUP BY ALL
),
pairs AS (
    SELECT u.country, c.country AS suggested_country,
           lower(trim(u.country, ' ')) AS a, lower(trim(c.country, ' ')) AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS characters,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) t (code)) AS bytes
    FROM unlisted u, countries c
),
nearest AS (
    SELECT country, suggested_country,
           levenshtein(translate(a, characters, bytes), translate(b, characters, bytes))::INTEGER
               AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY edit_distance, suggested_country) = 1
)
SELECT * FROM unlisted LEFT JOIN nearest USING (country)
