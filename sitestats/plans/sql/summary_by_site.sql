-- Headline figures per site; visitor-day pairs are counted within each site.
WITH scoped AS (
  SELECT site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE AS day, time_on_page
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
), pairs AS (
  SELECT site, visitor_hash, day, count(*) AS n FROM scoped GROUP BY 1, 2, 3
), per_site AS (
  SELECT site, count(*)::HUGEINT AS pairs, count(*) FILTER (WHERE n = 1)::HUGEINT AS singles FROM pairs GROUP BY 1
), base AS (
  SELECT site, count(*) AS pageviews, count(DISTINCT visitor_hash) AS uniques,
         sum(time_on_page)::HUGEINT AS t_sum, count(time_on_page)::HUGEINT AS t_cnt
  FROM scoped GROUP BY 1
)
SELECT b.site, b.pageviews::BIGINT AS pageviews, b.uniques::BIGINT AS uniques,
       ((2 * p.singles * 10000 + p.pairs) // (2 * p.pairs))::DOUBLE / 10000 AS bounce_rate,
       CASE WHEN b.t_cnt = 0 THEN NULL ELSE ((2 * b.t_sum + b.t_cnt) // (2 * b.t_cnt))::DOUBLE END AS avg_time
FROM base b JOIN per_site p USING (site)
