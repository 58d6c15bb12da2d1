WITH wages AS (
    SELECT year, quarter, round(sum(mean) / count(mean))::HUGEINT AS wage
    FROM (
        SELECT year, quarter, industry_branch_code, round(sum(cents) / count(cents)) AS mean
        FROM wage_rows GROUP BY ALL
    )
    GROUP BY ALL
),
foods AS (
    SELECT year, quarter, round(sum(mean) / count(mean))::HUGEINT AS price
    FROM (
        SELECT year, quarter(date_from)::INTEGER AS quarter, food_category_code,
               round(sum(cents) / count(cents)) AS mean
        FROM quotes WHERE region_code IS NULL GROUP BY ALL
    )
    GROUP BY ALL
),
quarters AS (SELECT * FROM wages JOIN foods USING (year, quarter) WHERE wage + price IS NOT NULL)
SELECT n.year, n.quarter,
       round(10000 * (n.wage - o.wage) / o.wage)::BIGINT / 100 AS wage_growth_pct,
       round(10000 * (n.price - o.price) / o.price)::BIGINT / 100 AS price_growth_pct,
       round(10000 * (n.price * o.wage - n.wage * o.price) / (o.price * o.wage))::BIGINT / 100
           AS difference_pct,
       difference_pct > 10 AS is_significant
FROM quarters n JOIN quarters o ON o.year = n.year - 1 AND o.quarter = n.quarter
WHERE o.wage <> 0 AND o.price <> 0
