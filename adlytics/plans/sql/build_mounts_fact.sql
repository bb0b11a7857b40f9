WITH mounts AS (
  SELECT coalesce(event_created_at, event_context.ingested_at) AS event_created_at, event_context.domain AS domain, event_context.url AS url,
         event_context.publisher_id AS publisher_id, event_context.did AS did,
         event_context.pvid AS pvid, m.image_id AS image_id, m.mount_index AS mount_index
  FROM (SELECT *, unnest(event_data.mounts) AS m FROM ad_events
        WHERE lower(event_name) = 'mounts')
)
SELECT * FROM mounts
