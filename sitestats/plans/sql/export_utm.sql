-- Campaign triples where source or medium is set, positioned by visitors then the triple (nulls last).
WITH c AS (
  SELECT utm_source AS source, utm_medium AS medium, utm_campaign AS campaign, count(DISTINCT visitor_hash) AS visitors
  FROM hits WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND (utm_source IS NOT NULL OR utm_medium IS NOT NULL) GROUP BY 1, 2, 3
)
SELECT source, medium, campaign, visitors,
       row_number() OVER (ORDER BY visitors DESC, source ASC NULLS LAST, medium ASC NULLS LAST,
                          campaign ASC NULLS LAST)::INTEGER AS position FROM c
