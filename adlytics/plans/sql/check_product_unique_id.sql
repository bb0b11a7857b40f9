SELECT id, count(*) AS n FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
