-- Every day 2025-10-01 .. 2026-06-30: summed summaries (existing plus added) before 2026-04-02, raw hits after, zeros otherwise.
WITH h AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, * FROM hits),
added AS (
  SELECT date, site, count(*) AS pageviews, count(DISTINCT visitor_hash) AS unique_visitors
  FROM h WHERE date < DATE '2026-04-02'
    AND NOT EXISTS (SELECT 1 FROM daily_summaries s WHERE s.date = h.date AND s.site = h.site)
  GROUP BY 1, 2
), s AS (
  SELECT date, site, pageviews, unique_visitors FROM daily_summaries UNION ALL SELECT * FROM added
), old AS (
  SELECT date, sum(pageviews) AS pageviews, sum(unique_visitors) AS uniques FROM s
  WHERE date BETWEEN DATE '2025-10-01' AND DATE '2026-04-01' GROUP BY 1
), recent AS (
  SELECT date, count(*) AS pageviews, count(DISTINCT visitor_hash) AS uniques FROM h
  WHERE date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30' GROUP BY 1
), days AS (SELECT * FROM old UNION ALL SELECT * FROM recent),
cal AS (SELECT unnest(generate_series(DATE '2025-10-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS date)
SELECT cal.date, coalesce(d.pageviews, 0)::BIGINT AS pageviews, coalesce(d.uniques, 0)::BIGINT AS uniques
FROM cal LEFT JOIN days d USING (date)
