WITH pairs AS (
    SELECT * FROM yearly_wages JOIN yearly_prices USING (year) JOIN comparable USING (year)
)
SELECT n.year, industry_branch_code, food_category_code,
       round(10000 * (n.wage - o.wage) / nullif(o.wage, 0))::BIGINT / 100 AS wage_growth_pct,
       round(10000 * (n.price - o.price) / nullif(o.price, 0))::BIGINT / 100 AS price_growth_pct,
       round(10000 * (n.price::HUGEINT * o.wage - n.wage::HUGEINT * o.price)
             / nullif(o.price::HUGEINT * o.wage, 0))::BIGINT / 100 AS difference_pct
FROM pairs n JOIN pairs o USING (industry_branch_code, food_category_code)
WHERE o.year = n.year_before AND difference_pct > 10
