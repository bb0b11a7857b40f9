SELECT coalesce(event_created_at, event_context.ingested_at) AS event_created_at, event_context.eid AS eid,
       event_context.publisher_id AS publisher_id, event_context.domain AS domain,
       event_context.url AS url, event_context.did AS did, event_context.ua AS ua,
       event_context.pvid AS pvid
FROM ad_events WHERE event_name IS NULL
