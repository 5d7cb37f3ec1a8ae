-- Top 50 labelled values of every event name by count.
WITH c AS (
  SELECT name, CASE WHEN value IS NULL OR value = '' THEN '(no value)' ELSE value END AS value,
         count(*) AS count, count(DISTINCT visitor_hash) AS uniques
  FROM custom_events GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY count DESC, value ASC)::INTEGER AS rank FROM c
)
SELECT name, value, count, uniques, rank FROM r WHERE rank <= 50
