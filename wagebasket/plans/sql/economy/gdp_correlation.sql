SELECT lag_years, count(*) AS n,
       if(count(DISTINCT gdp_bp) > 1 AND count(DISTINCT wage_bp) > 1,
          round(corr(gdp_bp, wage_bp), 4) + 0, NULL) AS wage_corr,
       if(count(DISTINCT gdp_bp) > 1 AND count(DISTINCT price_bp) > 1,
          round(corr(gdp_bp, price_bp), 4) + 0, NULL) AS price_corr
FROM lagged_effects
WHERE wage_bp IS NOT NULL AND price_bp IS NOT NULL
GROUP BY ALL
