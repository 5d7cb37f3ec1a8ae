-- Referring domains by visitors, direct traffic excluded, ranks 1 to 50.
WITH c AS (
  SELECT referrer_domain AS domain, count(DISTINCT visitor_hash) AS visitors, count(*) AS views
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND referrer_domain IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY visitors DESC, domain ASC)::INTEGER AS rank FROM c
)
SELECT domain, visitors, views, rank FROM r WHERE rank <= 50
