SELECT id, count(*) AS current_record_count FROM campaign_versions WHERE current_record
GROUP BY id HAVING count(*) > 1
