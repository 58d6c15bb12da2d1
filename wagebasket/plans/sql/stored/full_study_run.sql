SELECT 'wage_price_panel' AS output_name, count(*) AS row_count, min(year) AS first_year,
       max(year) AS last_year, sum(price) / 100 AS control_total
FROM yearly_wages JOIN yearly_prices USING (year)
UNION ALL
SELECT 'macro_panel', count(*), min(year), max(year), sum(gdp)::VARCHAR::DOUBLE FROM european
UNION ALL
SELECT 'wage_trend', count(*), min(year), max(year), sum(change_bp) / 100
FROM wage_steps WHERE wage_before IS NOT NULL
UNION ALL
SELECT 'purchasing_power', count(*), min(year), max(year), sum(packs)::DOUBLE FROM end_year_packs
UNION ALL
SELECT 'price_growth_ranking', count(*), NULL, NULL, sum(growth_bp) / 100 FROM food_growth
UNION ALL
SELECT 'price_wage_gap', count(*), min(year), max(year), sum(gap_bp) / 100 FROM level_steps
UNION ALL
SELECT 'gdp_wage_price_growth', count(*), min(year), max(year), sum(gdp_bp) / 100
FROM gdp_steps SEMI JOIN comparable USING (year)
WHERE country = 'Czech Republic' AND gdp_before IS NOT NULL
