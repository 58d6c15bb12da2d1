SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY abs(rise) DESC, food_category_code))::INTEGER
           AS contribution_rank,
       food_category_code, round(10000 * rise / before)::BIGINT / 100 AS yoy_change_pct,
       round(1000000 * rise / sum(before) OVER (PARTITION BY year))::BIGINT / 10000
           AS contribution_points
FROM positive_steps
QUALIFY contribution_rank <= 10
