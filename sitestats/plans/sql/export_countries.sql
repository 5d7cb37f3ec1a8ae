-- Every non-null country with visitors, positioned by visitors then code.
WITH c AS (
  SELECT country_code, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND country_code IS NOT NULL GROUP BY 1
)
SELECT country_code, visitors, row_number() OVER (ORDER BY visitors DESC, country_code ASC)::INTEGER AS position FROM c
