SELECT year, industry_branch_code, wage / 100 AS avg_wages,
       lag(year) OVER (PARTITION BY industry_branch_code ORDER BY year) AS prev_year,
       wage_before / 100 AS prev_avg_wages
FROM wage_steps
