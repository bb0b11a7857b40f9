WITH clicks AS (
  SELECT coalesce(event_created_at, event_context.ingested_at) AS event_created_at, event_context.domain AS domain, event_context.url AS url,
         event_context.publisher_id AS publisher_id, event_context.did AS did,
         event_context.pvid AS pvid, event_data.image_id AS image_id,
         event_data.product_id AS product_id, event_data.product_url AS product_url,
         event_data.product_name AS product_name, event_data.product_price AS product_price,
         event_data.product_image_url AS product_image_url, event_data.brand_id AS brand_id,
         event_data.click_id AS click_id
  FROM ad_events WHERE lower(event_name) = 'productclick'
), bounds AS (
  SELECT CAST(timezone('UTC', max(event_created_at)) AS DATE) AS max_day FROM clicks
), week AS (
  SELECT brand_id, product_id, product_name, count(*) AS clicks
  FROM clicks, bounds
  WHERE CAST(timezone('UTC', event_created_at) AS DATE) BETWEEN max_day - 6 AND max_day
  GROUP BY brand_id, product_id, product_name
), top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY clicks DESC, product_id ASC NULLS LAST) AS rn FROM week) WHERE rn <= 3)
SELECT top.brand_id, top.product_id, top.product_name, top.clicks FROM top LEFT JOIN products p ON top.product_id = p.id
