-- Headline figures: pageviews, distinct visitors, share of single-view visitor-days, mean time.
WITH scoped AS (
  SELECT visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE AS day, time_on_page
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), pairs AS (
  SELECT visitor_hash, day, count(*) AS n FROM scoped GROUP BY 1, 2
), totals AS (
  SELECT (SELECT count(*) FROM scoped) AS pageviews,
         (SELECT count(DISTINCT visitor_hash) FROM scoped) AS uniques,
         (SELECT count(*) FROM pairs)::HUGEINT AS pairs,
         (SELECT count(*) FROM pairs WHERE n = 1)::HUGEINT AS singles,
         (SELECT sum(time_on_page) FROM scoped)::HUGEINT AS t_sum,
         (SELECT count(time_on_page) FROM scoped)::HUGEINT AS t_cnt
)
SELECT pageviews::BIGINT AS pageviews, uniques::BIGINT AS uniques,
       CASE WHEN pairs = 0 THEN 0.0 ELSE ((2 * singles * 10000 + pairs) // (2 * pairs))::DOUBLE / 10000 END AS bounce_rate,
       CASE WHEN t_cnt = 0 THEN NULL ELSE ((2 * t_sum + t_cnt) // (2 * t_cnt))::DOUBLE END AS avg_time,
       false AS approximate
FROM totals
