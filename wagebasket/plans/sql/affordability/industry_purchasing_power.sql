SELECT year, industry_branch_code, food_category_code, packs AS quantity_affordable,
       packs - lag(packs) OVER (PARTITION BY industry_branch_code, food_category_code ORDER BY year)
           AS quantity_change
FROM (
    SELECT *, round(wage / nullif(price, 0))::BIGINT AS packs
    FROM yearly_wages JOIN yearly_prices USING (year)
)
