SELECT c.id, c.valid_from, c.brand_id FROM campaign_versions c
WHERE c.brand_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brands b WHERE b.id = c.brand_id)
