SELECT id, valid_from, 'id' AS column_name FROM campaign_versions WHERE id IS NULL
UNION ALL SELECT id, valid_from, 'name' FROM campaign_versions WHERE name IS NULL
UNION ALL SELECT id, valid_from, 'brand_id' FROM campaign_versions WHERE brand_id IS NULL
UNION ALL SELECT id, valid_from, 'company_name' FROM campaign_versions WHERE company_name IS NULL
UNION ALL SELECT id, valid_from, 'created_at' FROM campaign_versions WHERE created_at IS NULL
UNION ALL SELECT id, valid_from, 'valid_from' FROM campaign_versions WHERE valid_from IS NULL
UNION ALL SELECT id, valid_from, 'valid_to' FROM campaign_versions WHERE valid_to IS NULL
UNION ALL SELECT id, valid_from, 'current_record' FROM campaign_versions WHERE current_record IS NULL
