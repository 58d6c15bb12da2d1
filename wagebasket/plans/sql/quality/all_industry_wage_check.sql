SELECT year, wage / 100 AS derived_wage, reported / 100 AS reported_wage,
       round(10000 * (wage - reported) / nullif(reported, 0))::BIGINT / 100 AS difference_pct
FROM wage_level
FULL JOIN (
    SELECT year, round(sum(cents) / count(cents))::BIGINT AS reported
    FROM reports WHERE value_type_code = 1 AND industry_branch_code IS NULL GROUP BY ALL
) USING (year)
