WITH pairs AS (
    SELECT * FROM yearly_wages JOIN yearly_prices USING (year) WHERE wage > 0 AND price > 0
),
changes AS (
    SELECT industry_branch_code, food_category_code,
           round(10000 * (n.wage::HUGEINT * o.price - o.wage::HUGEINT * n.price)
                 / (o.wage::HUGEINT * n.price))::BIGINT AS change_bp
    FROM pairs n JOIN pairs o USING (industry_branch_code, food_category_code)
    WHERE o.year = (SELECT min(year) FROM comparable)
      AND n.year = (SELECT max(year) FROM comparable) AND o.year < n.year
)
SELECT industry_branch_code,
       (row_number() OVER (PARTITION BY industry_branch_code
                           ORDER BY change_bp, food_category_code))::INTEGER AS loss_rank,
       food_category_code, change_bp / 100 AS affordability_change_pct
FROM changes
QUALIFY loss_rank <= 10
