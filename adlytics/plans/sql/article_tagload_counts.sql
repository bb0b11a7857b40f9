WITH ev AS (
  SELECT event_context.pvid AS pvid, event_context.domain AS domain, event_context.url AS url,
         event_context.publisher_id AS publisher_id, event_context.did AS did,
         event_context.ua AS ua, coalesce(event_created_at, event_context.ingested_at) AS t
  FROM ad_events
  WHERE lower(event_name) = 'tagloaded' AND event_context.pvid IS NOT NULL
), tagloads AS (
  SELECT pvid, domain, url, publisher_id, did, ua, t AS tagload_at FROM (
    SELECT *, row_number() OVER (PARTITION BY pvid ORDER BY t ASC NULLS LAST,
      domain NULLS FIRST, url NULLS FIRST, publisher_id NULLS FIRST, did NULLS FIRST,
      ua NULLS FIRST) AS rn
    FROM ev) WHERE rn = 1
)
SELECT domain, url, count(*) AS tagloads FROM tagloads GROUP BY domain, url
