SELECT year, count(*) AS industry_count,
       round(sum(wage::HUGEINT * staff) / sum(staff))::BIGINT / 100 AS weighted_wage,
       round(sum(wage) / count(*))::BIGINT / 100 AS unweighted_wage
FROM staffed_wages
GROUP BY ALL
