WITH timed AS (
  SELECT lower(event_name) AS event_type, coalesce(event_created_at, event_context.ingested_at) AS event_at
  FROM ad_events
)
SELECT event_type, CAST(timezone('UTC', event_at) AS DATE) AS event_day, count(*) AS rows,
       min(event_at) AS first_event_at, max(event_at) AS last_event_at
FROM timed GROUP BY ALL
