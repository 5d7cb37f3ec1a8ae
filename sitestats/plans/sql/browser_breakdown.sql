-- Visitors per browser, nulls excluded, fixed top 20.
WITH c AS (
  SELECT browser AS name, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND browser IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, name ASC)::INTEGER AS rank FROM c
)
SELECT name, visitors, rank FROM r WHERE rank <= 20
