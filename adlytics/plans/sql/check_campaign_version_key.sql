SELECT id, valid_from, count(*) AS n FROM campaign_versions GROUP BY id, valid_from HAVING count(*) > 1
