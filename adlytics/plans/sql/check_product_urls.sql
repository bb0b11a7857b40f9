SELECT id, 'product_url' AS column_name, product_url AS value FROM products
WHERE product_url IS NOT NULL AND NOT regexp_matches(product_url, '(?s)^https?://.+')
UNION ALL
SELECT id, 'image_url', image_url FROM products
WHERE image_url IS NOT NULL AND NOT regexp_matches(image_url, '(?s)^https?://.+')
