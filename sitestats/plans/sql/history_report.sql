-- Expired days without a summary are cut to the values that a summary keeps; nulls take a place there.
WITH v AS (
  SELECT * FROM (
    SELECT site, (created_at AT TIME ZONE 'UTC')::DATE AS date, visitor_hash, page_path, referrer_domain,
           country_code, device_type, browser, os, screen_res, language FROM hits)
  UNPIVOT INCLUDE NULLS (value FOR dimension IN (
    page_path, referrer_domain, country_code, device_type, browser, os, screen_res, language))
), counted AS (
  SELECT site, date, dimension, value, count(DISTINCT visitor_hash) AS visitors FROM v GROUP BY ALL
), added AS (
  SELECT site, date, dimension, value, visitors FROM counted
  WHERE date < DATE '2026-04-02' AND (site, date) NOT IN (SELECT (site, date) FROM daily_summaries)
  QUALIFY row_number() OVER (PARTITION BY site, date, dimension ORDER BY visitors DESC, value NULLS LAST)
    <= CASE WHEN dimension IN ('page_path', 'referrer_domain', 'country_code') THEN 50 WHEN dimension = 'device_type' THEN 10 ELSE 20 END
), kept AS (
  SELECT site, date, 'page_path' AS dimension, unnest(top_pages) AS e FROM daily_summaries
  UNION ALL SELECT site, date, 'referrer_domain', unnest(top_referrers) FROM daily_summaries
  UNION ALL SELECT site, date, 'country_code', unnest(top_countries) FROM daily_summaries
  UNION ALL SELECT site, date, 'device_type', unnest(devices) FROM daily_summaries
  UNION ALL SELECT site, date, 'browser', unnest(browsers) FROM daily_summaries
  UNION ALL SELECT site, date, 'os', unnest(operating_systems) FROM daily_summaries
  UNION ALL SELECT site, date, 'screen_res', unnest(screens) FROM daily_summaries
  UNION ALL SELECT site, date, 'language', unnest(languages) FROM daily_summaries
), daily AS (
  SELECT site, date, dimension, e.value AS value, e.visitors AS visitors FROM kept WHERE date < DATE '2026-04-02'
  UNION ALL SELECT * FROM added
  UNION ALL SELECT * FROM counted WHERE date >= DATE '2026-04-02'
), totals AS (
  SELECT site, dimension, value, sum(visitors)::BIGINT AS visitors, min(date) AS first_day, max(date) AS last_day
  FROM daily WHERE date BETWEEN DATE '2025-10-01' AND DATE '2026-06-30' AND value IS NOT NULL AND visitors IS NOT NULL
  GROUP BY site, dimension, value
)
SELECT site, dimension, value, visitors, first_day, last_day,
       row_number() OVER (PARTITION BY site, dimension ORDER BY visitors DESC, value) AS rank
FROM totals
