SELECT food_category_code, region_code, count(*) AS quote_count,
       exp(regr_slope(log_price, years)) AS annual_factor,
       exp(regr_intercept(log_price, years) + regr_slope(log_price, years) * max(years))
           AS fitted_last_price
FROM (
    SELECT *, ln(cents / 100) AS log_price, (date_from - DATE '2000-01-01') / 365.25 AS years
    FROM quotes WHERE cents > 0
)
GROUP BY ALL
HAVING max(date_from) - min(date_from) >= 365
