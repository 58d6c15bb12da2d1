SELECT payroll_id, year, quarter, industry_branch_code, cents / 100 AS value, industry_branch_name
FROM wage_rows JOIN industry_list USING (industry_branch_code)
