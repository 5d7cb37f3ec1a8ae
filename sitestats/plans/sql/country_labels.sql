-- Top 50 countries labelled 'Name (CODE)', or the code alone without a name.
WITH c AS (
  SELECT country_code AS code, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND country_code IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, code ASC)::INTEGER AS rank FROM c
)
SELECT r.code, r.visitors, r.rank,
       CASE WHEN n.name IS NULL THEN r.code ELSE n.name || ' (' || r.code || ')' END AS label
FROM r LEFT JOIN country_names n ON n.code = r.code
WHERE r.rank <= 50
