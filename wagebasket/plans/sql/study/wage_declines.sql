SELECT year, industry_branch_name, wage / 100 AS avg_wages, wage_before / 100 AS prev_avg_wages,
       change_bp / 100 AS yoy_change_pct, 'Pokles' AS trend
FROM wage_steps JOIN industry_list USING (industry_branch_code)
WHERE change_bp < 0
