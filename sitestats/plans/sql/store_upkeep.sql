-- Daily traffic after days before June were summarised and their raw rows ended.
WITH missing AS (
  SELECT CAST(created_at AS DATE) AS date, site, count(*) AS pageviews, count(DISTINCT visitor_hash) AS unique_visitors
  FROM hits
  WHERE created_at < TIMESTAMP '2026-06-01' AND (CAST(created_at AS DATE), site) NOT IN (SELECT (date, site) FROM daily_summaries)
  GROUP BY ALL
), days AS (
  SELECT date, sum(pageviews) AS pageviews, sum(unique_visitors) AS uniques
  FROM (SELECT date, pageviews, unique_visitors FROM daily_summaries UNION ALL SELECT date, pageviews, unique_visitors FROM missing)
  WHERE date < DATE '2026-06-01' GROUP BY date
  UNION ALL
  SELECT CAST(created_at AS DATE), count(*), count(DISTINCT visitor_hash) FROM hits WHERE created_at >= TIMESTAMP '2026-06-01' GROUP BY ALL
), events AS (
  SELECT CAST(created_at AS DATE) AS date, count(*) AS events FROM custom_events WHERE created_at >= TIMESTAMP '2026-06-01' GROUP BY ALL
)
SELECT CAST(c.date AS DATE) AS date, CASE WHEN c.date < DATE '2026-06-01' THEN 'summary' ELSE 'raw' END AS source,
       CAST(coalesce(d.pageviews, 0) AS BIGINT) AS pageviews, CAST(coalesce(d.uniques, 0) AS BIGINT) AS uniques,
       CAST(coalesce(e.events, 0) AS BIGINT) AS events
FROM range(DATE '2025-10-01', DATE '2026-07-01', INTERVAL 1 DAY) c(date)
LEFT JOIN days d ON d.date = c.date LEFT JOIN events e ON e.date = c.date
