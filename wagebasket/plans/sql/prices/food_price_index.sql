WITH priced AS (
    SELECT *, dense_rank() OVER (ORDER BY year) AS place FROM yearly_prices WHERE price > 0
),
links AS (
    SELECT n.year, count(o.price) AS matched_count, exp(avg(ln(n.price / o.price))) AS link_factor
    FROM priced n
    LEFT JOIN priced o ON o.food_category_code = n.food_category_code AND o.place = n.place - 1
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(link_factor, 1)) OVER (ORDER BY year) AS price_index FROM links
