WITH listed AS (SELECT DISTINCT * FROM campaign_versions), compared AS (
  SELECT *, count(*) OVER (PARTITION BY id, valid_from) AS same_key,
         count(*) FILTER (WHERE current_record) OVER (PARTITION BY id) AS current_versions
  FROM listed
)
SELECT id, name, brand_id, product_type, cpc_rate, cpm_rate, cpa_percentage, company_name, company_domain,
       created_at, valid_from, valid_to, current_record
FROM compared
WHERE id IS NOT NULL AND created_at IS NOT NULL AND current_record IS NOT NULL
  AND brand_id IN (SELECT id FROM brands)
  AND trim(name, ' ') != '' AND trim(company_name, ' ') != '' AND (company_domain IS NULL OR trim(company_domain, ' ') != '')
  AND valid_from < valid_to AND same_key = 1
  AND (NOT current_record OR (current_versions = 1 AND valid_to = DATE '9999-12-31'))
  AND (cpc_rate IS NULL OR cpc_rate > 0) AND (cpm_rate IS NULL OR cpm_rate > 0)
  AND (cpa_percentage IS NULL OR cpa_percentage BETWEEN 0 AND 1)
  AND CASE WHEN product_type IS NULL THEN true
           WHEN product_type = 'CPC' THEN cpc_rate IS NOT NULL AND cpm_rate IS NULL AND cpa_percentage IS NULL
           WHEN product_type = 'CPM' THEN cpm_rate IS NOT NULL AND cpc_rate IS NULL AND cpa_percentage IS NULL
           WHEN product_type = 'CPA' THEN cpa_percentage IS NOT NULL AND cpc_rate IS NULL AND cpm_rate IS NULL
           ELSE false END
