SELECT id, sku, price, sale_price FROM products
WHERE price <= 0 OR (sale_price IS NOT NULL AND sale_price <= 0)
