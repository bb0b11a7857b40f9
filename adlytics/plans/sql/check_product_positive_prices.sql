SELECT id, 'price' AS column_name, price AS value FROM products WHERE price <= 0
UNION ALL SELECT id, 'sale_price', sale_price FROM products WHERE sale_price <= 0
