SELECT year, industry_branch_code, yearly_wages.wage / 100 AS avg_wages,
       wage_level.wage / 100 AS avg_national_wage
FROM yearly_wages JOIN wage_level USING (year)
