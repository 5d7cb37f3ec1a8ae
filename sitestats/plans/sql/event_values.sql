-- Values of the event add_to_cart by count; null or empty values labelled '(no value)'.
WITH c AS (
  SELECT CASE WHEN value IS NULL OR value = '' THEN '(no value)' ELSE value END AS value,
         count(*) AS count, count(DISTINCT visitor_hash) AS uniques
  FROM custom_events WHERE name = 'add_to_cart' GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY count DESC, value ASC)::INTEGER AS rank FROM c
)
SELECT value, count, uniques, rank FROM r WHERE rank <= 50
