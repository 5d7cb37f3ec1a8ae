-- Per (UTC date, site): pageviews, distinct visitors, single-view visitors over visitors (4 places), mean time (1 place).
WITH v AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, site, visitor_hash,
         count(*) AS n, sum(time_on_page) AS t_sum, count(time_on_page) AS t_cnt
  FROM hits GROUP BY 1, 2, 3
), d AS (
  SELECT date, site, sum(n)::BIGINT AS pageviews, count(*)::BIGINT AS unique_visitors,
         count(*) FILTER (WHERE n = 1)::HUGEINT AS singles, sum(t_sum)::HUGEINT AS t_sum, sum(t_cnt)::HUGEINT AS t_cnt
  FROM v GROUP BY 1, 2
)
SELECT date, site, pageviews, unique_visitors,
       ((2 * singles * 10000 + unique_visitors) // (2 * unique_visitors))::DOUBLE / 10000 AS bounce_rate,
       CASE WHEN t_cnt = 0 THEN NULL ELSE ((2 * t_sum * 10 + t_cnt) // (2 * t_cnt))::DOUBLE / 10 END AS avg_time_on_page
FROM d
