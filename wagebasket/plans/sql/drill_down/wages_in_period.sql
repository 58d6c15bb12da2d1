SELECT year, industry_branch_code, wage / 100 AS avg_wages
FROM yearly_wages
WHERE year >= ANY (SELECT year FROM comparable) AND year <= ANY (SELECT year FROM comparable)
