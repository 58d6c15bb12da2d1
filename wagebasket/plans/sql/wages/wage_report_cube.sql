SELECT year, quarter, industry_branch_code, count(*) AS report_count,
       round(sum(cents) / count(*))::BIGINT / 100 AS avg_wages,
       min(cents) / 100 AS min_wage, max(cents) / 100 AS max_wage
FROM wage_rows
WHERE quarter BETWEEN 1 AND 4 AND cents IS NOT NULL
GROUP BY CUBE (year, quarter, industry_branch_code)
HAVING count(*) > 0
