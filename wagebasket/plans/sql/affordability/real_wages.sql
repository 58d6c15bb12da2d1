SELECT year, industry_branch_code, wage / 100 AS avg_wages, deflated / 100 AS real_wage,
       round(10000 * (deflated - lag(deflated) OVER years)
             / nullif(lag(deflated) OVER years, 0))::BIGINT / 100 AS real_change_pct
FROM (
    SELECT *, round(wage::HUGEINT * (SELECT price FROM levels ORDER BY year LIMIT 1)
                    / nullif(price, 0))::BIGINT AS deflated
    FROM yearly_wages JOIN price_level USING (year)
)
WINDOW years AS (PARTITION BY industry_branch_code ORDER BY year)
