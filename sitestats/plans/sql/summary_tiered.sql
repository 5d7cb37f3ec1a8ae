-- Tiered headline: summaries (existing plus those for unsummarised days) before 2026-04-02, raw hits after.
WITH h AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, * FROM hits),
v AS (
  SELECT date, site, visitor_hash, count(*) AS n, sum(time_on_page) AS t_sum, count(time_on_page) AS t_cnt
  FROM h WHERE date < DATE '2026-04-02'
    AND NOT EXISTS (SELECT 1 FROM daily_summaries s WHERE s.date = h.date AND s.site = h.site)
  GROUP BY 1, 2, 3
), added AS (
  SELECT date, site, sum(n) AS pageviews, count(*) AS unique_visitors,
         ((2 * count(*) FILTER (WHERE n = 1)::HUGEINT * 10000 + count(*)) // (2 * count(*)))::DOUBLE / 10000 AS bounce_rate,
         CASE WHEN sum(t_cnt) = 0 THEN NULL
              ELSE ((2 * sum(t_sum)::HUGEINT * 10 + sum(t_cnt)) // (2 * sum(t_cnt)::HUGEINT))::DOUBLE / 10 END AS avg_time_on_page
  FROM v GROUP BY 1, 2
), s AS (
  SELECT date, site, pageviews, unique_visitors, bounce_rate, avg_time_on_page FROM daily_summaries
  UNION ALL SELECT * FROM added
), old AS (
  SELECT sum(pageviews)::HUGEINT AS s_pv, sum(unique_visitors)::HUGEINT AS s_uv, count(bounce_rate)::HUGEINT AS n,
         sum(round(bounce_rate * 10000))::HUGEINT AS s_bounce,
         sum(coalesce(round(avg_time_on_page * 10), 0))::HUGEINT AS s_time10
  FROM s WHERE date BETWEEN DATE '2025-10-01' AND DATE '2026-04-01'
), recent AS (
  SELECT count(*)::HUGEINT AS r_pv, count(DISTINCT visitor_hash)::HUGEINT AS r_uv,
         sum(time_on_page)::HUGEINT AS r_tsum, count(time_on_page)::HUGEINT AS r_tcnt
  FROM h WHERE date BETWEEN DATE '2026-04-02' AND DATE '2026-06-30'
), x AS (
  SELECT coalesce(s_pv, 0) AS s_pv, coalesce(s_uv, 0) AS s_uv, n, coalesce(s_bounce, 0) AS s_bounce,
         coalesce(s_time10, 0) AS s_time10, r_pv, r_uv, coalesce(r_tsum, 0) AS r_tsum, r_tcnt
  FROM old, recent
), f AS (
  SELECT *,
         CASE WHEN r_tcnt > 0 THEN s_time10 * r_tcnt + r_tsum * 10 ELSE s_time10 END AS num,
         CASE WHEN r_tcnt > 0 THEN r_tcnt * 10 * (n + 1) ELSE 10 * (n + 1) END AS den
  FROM x
)
SELECT (s_pv + r_pv)::BIGINT AS pageviews, (s_uv + r_uv)::BIGINT AS uniques,
       CASE WHEN n = 0 THEN 0.0 ELSE ((2 * s_bounce + n) // (2 * n))::DOUBLE / 10000 END AS bounce_rate,
       CASE WHEN r_tcnt = 0 AND s_time10 = 0 THEN NULL ELSE ((2 * num + den) // (2 * den))::DOUBLE END AS avg_time,
       n > 0 AS approximate
FROM f
