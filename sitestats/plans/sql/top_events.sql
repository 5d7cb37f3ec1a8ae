-- Event names by count, with distinct visitors, ranks 1 to 50.
WITH c AS (
  SELECT name, count(*) AS count, count(DISTINCT visitor_hash) AS uniques
  FROM custom_events WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY count DESC, name ASC)::INTEGER AS rank FROM c
)
SELECT name, count, uniques, rank FROM r WHERE rank <= 50
