-- Per (date, site, dimension): top-k groups by visitors (null ranks last among ties), null group dropped, renumbered.
WITH h AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, * FROM hits),
long AS (
  SELECT date, site, 'page_path' AS dimension, page_path AS value, visitor_hash FROM h
  UNION ALL SELECT date, site, 'referrer_domain', referrer_domain, visitor_hash FROM h
  UNION ALL SELECT date, site, 'country_code', country_code, visitor_hash FROM h
  UNION ALL SELECT date, site, 'device_type', device_type, visitor_hash FROM h
  UNION ALL SELECT date, site, 'browser', browser, visitor_hash FROM h
  UNION ALL SELECT date, site, 'os', os, visitor_hash FROM h
  UNION ALL SELECT date, site, 'screen_res', screen_res, visitor_hash FROM h
  UNION ALL SELECT date, site, 'language', language, visitor_hash FROM h
), c AS (
  SELECT date, site, dimension, value, count(DISTINCT visitor_hash) AS visitors FROM long GROUP BY 1, 2, 3, 4
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, site, dimension ORDER BY visitors DESC, value ASC NULLS LAST) AS r
  FROM c
), kept AS (
  SELECT * FROM r
  WHERE value IS NOT NULL
    AND r <= CASE dimension WHEN 'device_type' THEN 10 WHEN 'browser' THEN 20 WHEN 'os' THEN 20
                            WHEN 'screen_res' THEN 20 WHEN 'language' THEN 20 ELSE 50 END
)
SELECT date, site, dimension, value, visitors,
       row_number() OVER (PARTITION BY date, site, dimension ORDER BY visitors DESC, value ASC)::INTEGER AS rank
FROM kept
