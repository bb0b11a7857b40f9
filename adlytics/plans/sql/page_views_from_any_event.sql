WITH ev AS (
  SELECT event_context.pvid AS pvid, event_context.domain AS domain, event_context.url AS url,
         event_context.publisher_id AS publisher_id, event_context.did AS did,
         event_context.ua AS ua, coalesce(event_created_at, event_context.ingested_at) AS t
  FROM ad_events WHERE event_context.pvid IS NOT NULL
)
SELECT DISTINCT pvid, domain, url, publisher_id, did, ua,
       min(t) OVER (PARTITION BY pvid) AS first_seen_at
FROM ev
