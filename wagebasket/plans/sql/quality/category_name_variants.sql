WITH folded AS (
    SELECT code AS food_category_code,
           trim(regexp_replace(strip_accents(lower(name)), '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ')
               AS folded_name
    FROM categories
)
SELECT *, count(*) OVER namesakes AS group_size,
       min(food_category_code) OVER namesakes AS first_code
FROM folded
WHERE folded_name <> ''
WINDOW namesakes AS (PARTITION BY folded_name)
QUALIFY group_size > 1
