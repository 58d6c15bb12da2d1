SELECT industry_branch_name, round(sum(change_bp) / count(*))::BIGINT / 100 AS avg_annual_growth_pct
FROM wage_steps JOIN industry_list USING (industry_branch_code)
WHERE change_bp IS NOT NULL
GROUP BY industry_branch_code, industry_branch_name
