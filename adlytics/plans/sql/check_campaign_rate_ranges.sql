SELECT id, valid_from, 'cpc_rate' AS column_name, cpc_rate AS value FROM campaign_versions WHERE cpc_rate <= 0
UNION ALL SELECT id, valid_from, 'cpm_rate', cpm_rate FROM campaign_versions WHERE cpm_rate <= 0
UNION ALL SELECT id, valid_from, 'cpa_percentage', cpa_percentage FROM campaign_versions
WHERE cpa_percentage < 0 OR cpa_percentage > 1
