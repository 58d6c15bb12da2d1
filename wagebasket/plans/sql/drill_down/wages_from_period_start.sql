SELECT year, industry_branch_code, wage / 100 AS avg_wages,
       year - (SELECT min(year) FROM comparable) AS years_from_start
FROM yearly_wages
