WITH timed AS (
  SELECT event_context.did AS did, coalesce(event_created_at, event_context.ingested_at) AS event_at,
         event_context.pvid AS pvid, event_context.domain AS domain, event_context.eid AS eid,
         lower(event_name) = 'productclick' AS is_click
  FROM ad_events
), marked AS (
  SELECT *, CASE WHEN event_at - lag(event_at) OVER (PARTITION BY did ORDER BY event_at) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM timed WHERE did IS NOT NULL AND event_at IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY did ORDER BY event_at) AS visit FROM marked
)
SELECT did, min(event_at) AS started_at, max(event_at) AS ended_at, count(DISTINCT pvid) AS page_views,
       count(DISTINCT domain) AS domains, count(DISTINCT eid) AS events,
       count(DISTINCT eid) FILTER (WHERE is_click) AS clicks
FROM numbered GROUP BY did, visit
