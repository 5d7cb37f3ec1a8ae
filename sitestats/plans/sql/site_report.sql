-- Every ranked table of one site in May 2026, events included.
WITH scoped AS (
  SELECT * FROM hits WHERE site = 'shop.marlowe-goods.example'
   AND created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), named AS (
  SELECT 'pages' AS report, page_path AS name, visitor_hash FROM scoped
  UNION ALL SELECT 'referrers', referrer_domain, visitor_hash FROM scoped
  UNION ALL SELECT 'utm', utm_source, visitor_hash FROM scoped
  UNION ALL SELECT 'devices', device_type, visitor_hash FROM scoped
  UNION ALL SELECT 'countries', country_code, visitor_hash FROM scoped
  UNION ALL SELECT 'screens', screen_res, visitor_hash FROM scoped
  UNION ALL SELECT 'languages', language, visitor_hash FROM scoped
  UNION ALL SELECT 'events', name, visitor_hash FROM custom_events WHERE site = 'shop.marlowe-goods.example'
   AND created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), counted AS (
  SELECT report, name, count(*) AS total, count(DISTINCT visitor_hash) AS visitors
  FROM named WHERE name IS NOT NULL GROUP BY ALL
)
SELECT report, name, total, visitors, row_number() OVER (
  PARTITION BY report ORDER BY CASE WHEN report IN ('pages', 'events') THEN total ELSE visitors END DESC, name)::INTEGER AS rank
FROM counted QUALIFY rank <= CASE WHEN report = 'devices' THEN 20 ELSE 50 END
