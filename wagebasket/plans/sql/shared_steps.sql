WITH
reports AS (
    SELECT *, payroll_year AS year, payroll_quarter AS quarter,
           (value::DECIMAL(38, 2) * 100)::BIGINT AS cents
    FROM payroll
    WHERE payroll_year IS NOT NULL AND calculation_code = 100
),
wage_rows AS (
    SELECT * FROM reports
    WHERE value_type_code = 1 AND industry_branch_code IN (SELECT code FROM industries)
),
quotes AS (
    SELECT *, category_code AS food_category_code, year(date_from)::INTEGER AS year,
           date_trunc('month', date_from)::DATE AS month_start,
           (value::DECIMAL(38, 2) * 100)::BIGINT AS cents
    FROM prices
    WHERE date_from IS NOT NULL AND category_code IN (SELECT code FROM categories)
),
industry_list AS (
    SELECT code AS industry_branch_code, name AS industry_branch_name FROM industries
),
food_list AS (
    SELECT code AS food_category_code, name AS food_category_name,
           price_value AS food_price_value, price_unit AS food_price_unit,
           contains(lower(name), 'mléko') OR contains(lower(name), 'chléb') AS is_staple
    FROM categories
),
yearly_wages AS (
    SELECT year, industry_branch_code, round(sum(cents) / count(cents))::BIGINT AS wage
    FROM wage_rows GROUP BY ALL
),
staffed_wages AS (
    SELECT * FROM yearly_wages
    JOIN (
        SELECT year, industry_branch_code, round(sum(cents) / count(cents))::BIGINT AS staff
        FROM reports WHERE value_type_code = 2 GROUP BY ALL
    ) USING (year, industry_branch_code)
    WHERE wage IS NOT NULL AND staff > 0
),
yearly_prices AS (
    SELECT year, food_category_code, round(sum(cents) / count(cents))::BIGINT AS price
    FROM quotes WHERE region_code IS NULL GROUP BY ALL
),
positive_steps AS (
    SELECT n.year, food_category_code, n.price - o.price AS rise, o.price AS before
    FROM yearly_prices n JOIN yearly_prices o USING (food_category_code)
    WHERE o.year = n.year - 1 AND n.price > 0 AND o.price > 0
),
monthly_prices AS (
    SELECT food_category_code, month_start, sum(cents) / 100 / count(*) AS price
    FROM quotes WHERE region_code IS NULL AND cents > 0 GROUP BY ALL
),
wage_level AS (
    SELECT year, round(sum(wage) / count(wage))::BIGINT AS wage FROM yearly_wages GROUP BY ALL
),
price_level AS (
    SELECT year, round(sum(price) / count(price))::BIGINT AS price FROM yearly_prices GROUP BY ALL
),
comparable AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS year_before
    FROM (SELECT year FROM yearly_wages INTERSECT SELECT year FROM yearly_prices)
),
wage_steps AS (
    SELECT *, round(10000 * (wage - wage_before) / nullif(wage_before, 0))::BIGINT AS change_bp
    FROM (
        SELECT *, lag(wage) OVER (PARTITION BY industry_branch_code ORDER BY year) AS wage_before
        FROM yearly_wages SEMI JOIN comparable USING (year)
    )
),
price_steps AS (
    SELECT *, round(10000 * (price - price_before) / nullif(price_before, 0))::BIGINT AS change_bp
    FROM (
        SELECT *, lag(price) OVER (PARTITION BY food_category_code ORDER BY year) AS price_before
        FROM yearly_prices SEMI JOIN comparable USING (year)
    )
),
levels AS (SELECT * FROM wage_level JOIN price_level USING (year)),
level_steps AS (
    SELECT c.year,
           round(10000 * (n.wage - o.wage) / nullif(o.wage, 0))::BIGINT AS wage_bp,
           round(10000 * (n.price - o.price) / nullif(o.price, 0))::BIGINT AS price_bp,
           round(10000 * (n.price::HUGEINT * o.wage - n.wage::HUGEINT * o.price)
                 / nullif(o.price::HUGEINT * o.wage, 0))::BIGINT AS gap_bp
    FROM comparable c
    JOIN levels n ON n.year = c.year
    JOIN levels o ON o.year = c.year_before AND o.wage + o.price IS NOT NULL
),
european AS (
    SELECT * FROM economies JOIN countries USING (country)
    WHERE continent = 'Europe' AND gdp IS NOT NULL
      AND year >= ANY (SELECT year FROM comparable) AND year <= ANY (SELECT year FROM comparable)
),
gdp_steps AS (
    SELECT *, round((1000000 * (gdp - gdp_before))::HUGEINT
                    / nullif(100 * gdp_before, 0)::HUGEINT)::BIGINT AS gdp_bp
    FROM (
        SELECT *, lag(gdp) OVER (PARTITION BY country ORDER BY year) AS gdp_before
        FROM (SELECT DISTINCT country, year, gdp::DECIMAL(28, 2) AS gdp FROM european)
    )
),
home AS (
    SELECT DISTINCT year, (gdp::DECIMAL(38, 2) * 100)::HUGEINT AS gdp, gini
    FROM economies WHERE country = 'Czech Republic'
),
lagged_effects AS (
    SELECT l.year - g.year AS lag_years, g.year, gdp_bp, wage_bp, price_bp
    FROM gdp_steps g JOIN level_steps l ON l.year - g.year IN (0, 1)
    WHERE country = 'Czech Republic' AND gdp_bp IS NOT NULL
),
staple_prices AS (
    SELECT DISTINCT year, food_category_name, food_price_unit, price
    FROM price_steps JOIN food_list USING (food_category_code) WHERE is_staple
),
end_year_packs AS (
    SELECT *, round(wage / nullif(price, 0))::BIGINT AS packs
    FROM staple_prices JOIN wage_level USING (year)
    WHERE year IN ((SELECT min(year) FROM comparable), (SELECT max(year) FROM comparable))
),
food_growth AS (
    SELECT food_category_code, round(sum(change_bp) / count(*))::BIGINT AS growth_bp
    FROM price_steps WHERE change_bp IS NOT NULL GROUP BY ALL
)
