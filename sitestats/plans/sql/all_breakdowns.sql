-- Seven ranked breakdowns: pages by views, others by visitors; top 20 device types, top 50 otherwise.
WITH scoped AS (SELECT * FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
long AS (
  SELECT 'page' AS dimension, page_path AS value, visitor_hash FROM scoped
  UNION ALL SELECT 'referrer', referrer_domain, visitor_hash FROM scoped
  UNION ALL SELECT 'utm_source', utm_source, visitor_hash FROM scoped
  UNION ALL SELECT 'device_type', device_type, visitor_hash FROM scoped
  UNION ALL SELECT 'country', country_code, visitor_hash FROM scoped
  UNION ALL SELECT 'screen', screen_res, visitor_hash FROM scoped
  UNION ALL SELECT 'language', language, visitor_hash FROM scoped
), c AS (
  SELECT dimension, value, count(*) AS views, count(DISTINCT visitor_hash) AS visitors
  FROM long WHERE value IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dimension
           ORDER BY CASE WHEN dimension = 'page' THEN views ELSE visitors END DESC, value ASC)::INTEGER AS rank
  FROM c
)
SELECT dimension, value, views, visitors, rank FROM r
WHERE rank <= CASE WHEN dimension = 'device_type' THEN 20 ELSE 50 END
