-- Per (date, site): top 50 (source, medium, campaign) triples by visitors, nulls last in ties.
WITH c AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS date, site, utm_source AS source, utm_medium AS medium,
         utm_campaign AS campaign, count(DISTINCT visitor_hash) AS count
  FROM hits WHERE utm_source IS NOT NULL OR utm_medium IS NOT NULL OR utm_campaign IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, site
           ORDER BY count DESC, source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST)::INTEGER AS rank
  FROM c
)
SELECT date, site, source, medium, campaign, count, rank FROM r WHERE rank <= 50
