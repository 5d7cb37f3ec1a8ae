-- Values of country_code by visitors, nulls excluded, ranks 1 to 50.
WITH c AS (
  SELECT country_code AS code, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND country_code IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, code ASC)::INTEGER AS rank FROM c
)
SELECT code, visitors, rank FROM r WHERE rank <= 50
