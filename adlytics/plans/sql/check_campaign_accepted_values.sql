SELECT 'product_type' AS column_name, product_type AS value, count(*) AS n FROM campaign_versions
WHERE product_type IS NOT NULL AND product_type NOT IN ('CPC', 'CPA', 'CPM')
GROUP BY product_type
