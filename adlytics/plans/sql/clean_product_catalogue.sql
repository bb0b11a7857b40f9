WITH listed AS (SELECT DISTINCT * FROM products)
SELECT id, brand_id, sku, name, product_url, image_url, price, sale_price, created_at FROM listed
WHERE id IS NOT NULL AND sku IS NOT NULL AND created_at IS NOT NULL
  AND brand_id IN (SELECT id FROM brands)
  AND price > 0 AND (sale_price IS NULL OR sale_price > 0)
  AND trim(name, ' ') != '' AND (product_url IS NULL OR regexp_matches(product_url, '(?s)^https?://.+'))
  AND (image_url IS NULL OR regexp_matches(image_url, '(?s)^https?://.+'))
  AND id NOT IN (SELECT id FROM listed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  AND sku NOT IN (SELECT sku FROM listed WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1)
