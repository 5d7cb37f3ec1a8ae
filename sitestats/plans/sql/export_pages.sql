-- Every page with views and distinct visitors, positioned by views then path.
WITH c AS (
  SELECT page_path AS page, count(*) AS pageviews, count(DISTINCT visitor_hash) AS unique_visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1
)
SELECT page, pageviews, unique_visitors, row_number() OVER (ORDER BY pageviews DESC, page ASC)::INTEGER AS position FROM c
