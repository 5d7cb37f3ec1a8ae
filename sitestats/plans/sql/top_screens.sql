-- Values of screen_res by visitors, nulls excluded, ranks 1 to 50.
WITH c AS (
  SELECT screen_res AS resolution, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND screen_res IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, resolution ASC)::INTEGER AS rank FROM c
)
SELECT resolution, visitors, rank FROM r WHERE rank <= 50
