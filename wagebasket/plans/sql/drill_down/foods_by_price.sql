SELECT food_category_code, food_category_name,
       round(sum(price) / count(price))::BIGINT / 100 AS avg_price
FROM yearly_prices JOIN food_list USING (food_category_code)
GROUP BY ALL
