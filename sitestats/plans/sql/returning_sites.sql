-- Daily pageviews per site of both installations; each day is joined to the next one with traffic.
WITH h AS (
  SELECT site, (created_at AT TIME ZONE 'UTC')::DATE AS date FROM hits
  UNION ALL SELECT site, (created_at AT TIME ZONE 'UTC')::DATE FROM patchy_hits
), days AS (
  SELECT site, date, sum(n)::BIGINT AS n FROM (
    SELECT site, date, pageviews AS n FROM daily_summaries WHERE date < DATE '2026-04-02'
    UNION ALL
    SELECT site, date, count(*) FROM h
    WHERE date >= DATE '2026-04-02' OR (site, date) NOT IN (SELECT (site, date) FROM daily_summaries) GROUP BY 1, 2
  ) WHERE date BETWEEN DATE '2025-10-01' AND DATE '2026-06-30' GROUP BY 1, 2 HAVING sum(n) > 0
), gaps AS (
  SELECT a.site, a.date AS last_day, (SELECT min(b.date) FROM days b WHERE b.site = a.site AND b.date > a.date) AS return_day
  FROM days a
)
SELECT site, last_day, return_day, return_day - last_day - 1 AS days_without,
       (SELECT sum(n)::BIGINT FROM days d WHERE d.site = g.site AND d.date BETWEEN last_day - 6 AND last_day) AS pageviews_before,
       (SELECT sum(n)::BIGINT FROM days d WHERE d.site = g.site AND d.date BETWEEN return_day AND return_day + 6) AS pageviews_after
FROM gaps g WHERE return_day - last_day > 1
