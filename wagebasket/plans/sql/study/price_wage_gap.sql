SELECT year, wage_bp / 100 AS wage_growth_pct, price_bp / 100 AS price_growth_pct,
       gap_bp / 100 AS difference_pct,
       if(gap_bp > 1000, 'ANO – ceny rostly výrazně rychleji než mzdy', 'NE') AS significant_gap
FROM level_steps
