-- The newest 100,000 pageviews (created_at then id descending) with their export fields.
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC)::INTEGER AS position FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT position, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date, page_path AS page, visitor_hash,
       referrer_domain AS referrer, country_code AS country, device_type AS device, browser, os,
       screen_res AS screen, language, time_on_page
FROM r WHERE position <= 100000
