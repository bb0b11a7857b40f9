SELECT p.id, p.brand_id FROM products p
WHERE p.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands b WHERE b.id = p.brand_id)
