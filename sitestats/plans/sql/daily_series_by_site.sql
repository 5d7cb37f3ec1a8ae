-- Per (site, date) with data: summary rows (existing plus added) before 2026-04-02, raw hits after.
WITH h AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, * FROM hits),
added AS (
  SELECT date, site, count(*) AS pageviews, count(DISTINCT visitor_hash) AS unique_visitors
  FROM h WHERE date < DATE '2026-04-02'
    AND NOT EXISTS (SELECT 1 FROM daily_summaries s WHERE s.date = h.date AND s.site = h.site)
  GROUP BY 1, 2
), s AS (
  SELECT date, site, pageviews, unique_visitors FROM daily_summaries UNION ALL SELECT * FROM added
)
SELECT site, date, sum(pageviews)::BIGINT AS pageviews, sum(unique_visitors)::BIGINT AS uniques FROM s
WHERE date BETWEEN DATE '2025-10-01' AND DATE '2026-04-01' GROUP BY 1, 2
UNION ALL
SELECT site, date, count(*)::BIGINT, count(DISTINCT visitor_hash)::BIGINT FROM h
WHERE date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30' GROUP BY 1, 2
