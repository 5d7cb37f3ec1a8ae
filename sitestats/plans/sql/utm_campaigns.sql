-- Values of utm_campaign by visitors, nulls excluded, ranks 1 to 50.
WITH c AS (
  SELECT utm_campaign AS name, count(DISTINCT visitor_hash) AS visitors, count(*) AS views
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND utm_campaign IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, name ASC)::INTEGER AS rank FROM c
)
SELECT name, visitors, views, rank FROM r WHERE rank <= 50
