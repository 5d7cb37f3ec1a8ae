-- The newest 100,000 custom events (created_at then id descending) with their export fields.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS position FROM custom_events
)
SELECT position, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date, name, value, props, visitor_hash,
       page_path AS page, country_code AS country, device_type AS device, browser, os
FROM r WHERE position <= 100000
