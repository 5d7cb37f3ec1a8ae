-- Top 20 device types with each row's percentage of the returned total, half up to 1 place.
WITH c AS (
  SELECT device_type AS name, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND device_type IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, name ASC) AS rank FROM c
), top AS (SELECT * FROM r WHERE rank <= 20),
tot AS (SELECT sum(visitors)::HUGEINT AS total FROM top)
SELECT name, visitors, ((2 * visitors::HUGEINT * 100 * 10 + total) // (2 * total))::DOUBLE / 10 AS share
FROM top, tot
