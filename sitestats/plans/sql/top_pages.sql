-- Pages by views (ties by path), ranks 1 to 50.
WITH c AS (
  SELECT page_path, count(*) AS views, count(DISTINCT visitor_hash) AS uniques
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY views DESC, page_path ASC)::INTEGER AS rank FROM c
)
SELECT page_path, views, uniques, rank FROM r WHERE rank <= 50
