SELECT year, wage_bp / 100 AS wage_growth_pct, price_bp / 100 AS price_growth_pct,
       gap_bp / 100 AS difference_pct,
       'ANO – ceny rostly výrazně rychleji než mzdy' AS significant_gap
FROM level_steps
WHERE gap_bp > 1000
