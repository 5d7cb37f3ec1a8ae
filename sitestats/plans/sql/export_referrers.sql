-- Every non-null referring domain with visitors and views, positioned by visitors then domain.
WITH c AS (
  SELECT referrer_domain, count(DISTINCT visitor_hash) AS visitors, count(*) AS pageviews
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND referrer_domain IS NOT NULL GROUP BY 1
)
SELECT referrer_domain, visitors, pageviews,
       row_number() OVER (ORDER BY visitors DESC, referrer_domain ASC)::INTEGER AS position FROM c
