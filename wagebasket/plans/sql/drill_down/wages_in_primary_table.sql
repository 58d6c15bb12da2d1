SELECT year, industry_branch_code, industry_branch_name, wage / 100 AS avg_wages
FROM wage_steps JOIN industry_list USING (industry_branch_code)
