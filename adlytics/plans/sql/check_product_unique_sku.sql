SELECT sku, count(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
