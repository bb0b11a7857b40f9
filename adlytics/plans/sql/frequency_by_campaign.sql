WITH shown AS (
  SELECT CAST(timezone('UTC', coalesce(event_created_at, event_context.ingested_at)) AS DATE) AS event_day,
         event_context.did AS did, event_context.eid AS eid, p.brand_id AS brand_id
  FROM (SELECT *, unnest(event_data.products) AS p FROM ad_events WHERE lower(event_name) = 'productimpressions')
), exposed AS (
  SELECT c.id AS campaign_id, c.valid_from, s.did, count(DISTINCT s.eid) AS exposures
  FROM shown s JOIN campaign_versions c ON s.brand_id = c.brand_id AND s.event_day BETWEEN c.valid_from AND c.valid_to
  WHERE s.did IS NOT NULL AND s.eid IS NOT NULL
  GROUP BY ALL
), counted AS (
  SELECT campaign_id, valid_from, exposures, count(*) AS devices FROM exposed GROUP BY ALL
)
SELECT campaign_id, valid_from, exposures, devices,
       CAST(sum(devices) OVER (PARTITION BY campaign_id, valid_from ORDER BY exposures DESC) AS BIGINT) AS devices_or_more
FROM counted
