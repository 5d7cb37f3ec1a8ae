-- Ten most viewed pages of every site.
WITH c AS (
  SELECT site, page_path, count(*) AS views, count(DISTINCT visitor_hash) AS uniques
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY views DESC, page_path ASC)::INTEGER AS rank FROM c
)
SELECT site, page_path, views, uniques, rank FROM r WHERE rank <= 10
