SELECT payroll_id, year, quarter, industry_branch_code, cents / 100 AS value
FROM reports
WHERE value_type_code = 1 AND cents IS NOT NULL
