WITH impressions AS (
  SELECT coalesce(event_created_at, event_context.ingested_at) AS event_created_at, event_context.domain AS domain, event_context.url AS url,
         event_context.eid AS eid, event_context.publisher_id AS publisher_id,
         event_context.did AS did, event_context.pvid AS pvid, event_data.image_id AS image_id,
         p.product_id AS product_id, p.product_url AS product_url, p.product_name AS product_name,
         p.product_price AS product_price, p.product_image_url AS product_image_url,
         p.brand_id AS brand_id
  FROM (SELECT *, unnest(event_data.products) AS p FROM ad_events
        WHERE lower(event_name) = 'productimpressions')
), matched AS (
  SELECT c.id AS campaign_id, c.name AS campaign_name, c.valid_from, c.valid_to,
         CAST(timezone('UTC', event_created_at) AS DATE) AS event_day, i.eid, i.did, i.pvid, i.product_id, i.brand_id
  FROM impressions i JOIN campaign_versions c
    ON i.brand_id = c.brand_id
   AND CAST(timezone('UTC', event_created_at) AS DATE) BETWEEN c.valid_from AND c.valid_to
)
SELECT campaign_id, valid_from, valid_to, event_day, eid, did, pvid, product_id, brand_id FROM matched
