SELECT id, valid_from, 'name' AS column_name FROM campaign_versions WHERE trim(name, ' ') = ''
UNION ALL SELECT id, valid_from, 'company_name' FROM campaign_versions WHERE trim(company_name, ' ') = ''
UNION ALL SELECT id, valid_from, 'company_domain' FROM campaign_versions WHERE trim(company_domain, ' ') = ''
