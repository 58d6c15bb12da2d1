SELECT * FROM categories WHERE code IN (SELECT food_category_code FROM food_list WHERE is_staple)
