WITH current_quotes AS (
    SELECT DISTINCT ON (price_id) * FROM prices
    ORDER BY loaded_at DESC, value DESC NULLS LAST, date_from DESC NULLS LAST,
             category_code DESC NULLS LAST, region_code DESC NULLS LAST
),
corrected_prices AS (
    SELECT year(date_from)::INTEGER AS year, code AS food_category_code,
           round((100 * sum(value))::HUGEINT / count(value))::BIGINT AS corrected
    FROM current_quotes JOIN categories ON code = category_code
    WHERE region_code IS NULL AND date_from IS NOT NULL
    GROUP BY ALL
)
SELECT year, food_category_code, price / 100 AS study_price, corrected / 100 AS corrected_price,
       round(10000 * (corrected - price) / nullif(price, 0))::BIGINT / 100 AS revision_pct
FROM yearly_prices FULL JOIN corrected_prices USING (year, food_category_code)
WHERE price IS DISTINCT FROM corrected
