SELECT 'payroll' AS table_name,
       CASE WHEN value_type_code IS DISTINCT FROM 1 OR calculation_code IS DISTINCT FROM 100
                THEN 'other_measure'
            WHEN industry_branch_code IS NULL THEN 'all_industries'
            WHEN code IS NULL THEN 'unknown_code'
            WHEN payroll_year IS NULL THEN 'no_year'
            WHEN payroll_year NOT IN (SELECT year FROM yearly_prices) THEN 'unshared_year'
            WHEN value IS NULL THEN 'null_value'
            ELSE 'used' END AS outcome,
       count(*) AS row_count
FROM payroll LEFT JOIN industries ON code = industry_branch_code
GROUP BY outcome
UNION ALL
SELECT 'prices',
       CASE WHEN region_code IS NOT NULL THEN 'regional'
            WHEN code IS NULL THEN 'unknown_code'
            WHEN date_from IS NULL THEN 'no_year'
            WHEN year(date_from) NOT IN (SELECT year FROM yearly_wages) THEN 'unshared_year'
            WHEN value IS NULL THEN 'null_value'
            ELSE 'used' END AS outcome,
       count(*)
FROM prices LEFT JOIN categories ON code = category_code
GROUP BY outcome
