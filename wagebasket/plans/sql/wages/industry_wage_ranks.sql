WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY year ORDER BY wage DESC))::INTEGER AS place
    FROM yearly_wages WHERE wage IS NOT NULL
)
SELECT n.year, n.industry_branch_code, n.wage / 100 AS avg_wages, n.place AS wage_rank,
       o.place - n.place AS rank_gain,
       round(10000 * n.wage / nullif(l.wage, 0))::BIGINT / 100 AS pct_of_national
FROM ranked n
JOIN wage_level l ON l.year = n.year
LEFT JOIN ranked o ON o.industry_branch_code = n.industry_branch_code AND o.year = n.year - 1
