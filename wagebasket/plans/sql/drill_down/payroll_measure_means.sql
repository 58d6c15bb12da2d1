SELECT payroll_year AS year, value_type_code, calculation_code,
       round((sum(value) * 100)::HUGEINT / count(value))::BIGINT / 100 AS avg_value
FROM payroll
WHERE payroll_year IS NOT NULL
GROUP BY ALL
