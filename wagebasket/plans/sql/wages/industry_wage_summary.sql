WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY industry_branch_code ORDER BY year) AS place
    FROM wage_steps
),
streaks AS (
    SELECT *, place - max(if(change_bp < 0, 0, place))
                  OVER (PARTITION BY industry_branch_code ORDER BY year) AS falls_in_a_row
    FROM numbered
)
SELECT industry_branch_code, count(*) AS change_count,
       count(*) FILTER (change_bp < 0) AS fall_count, max(falls_in_a_row) AS longest_fall_run,
       min(change_bp) / 100 AS worst_change_pct, first(year ORDER BY change_bp, year) AS worst_year
FROM streaks
WHERE change_bp IS NOT NULL
GROUP BY ALL
