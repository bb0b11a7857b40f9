SELECT id, 'name' AS column_name FROM products WHERE trim(name, ' ') = ''
UNION ALL SELECT id, 'product_url' FROM products WHERE trim(product_url, ' ') = ''
