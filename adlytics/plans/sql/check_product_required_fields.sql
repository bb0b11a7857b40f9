SELECT id, 'id' AS column_name FROM products WHERE id IS NULL
UNION ALL SELECT id, 'brand_id' FROM products WHERE brand_id IS NULL
UNION ALL SELECT id, 'sku' FROM products WHERE sku IS NULL
UNION ALL SELECT id, 'name' FROM products WHERE name IS NULL
UNION ALL SELECT id, 'price' FROM products WHERE price IS NULL
UNION ALL SELECT id, 'created_at' FROM products WHERE created_at IS NULL
