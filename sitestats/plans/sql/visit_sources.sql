-- The first row of a visit gives its source; events only tell which visits converted.
WITH placed AS (
  SELECT site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(utm_source, referrer_domain) AS source,
         row_number() OVER visit AS place, count(*) OVER (PARTITION BY site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE) AS views
  FROM hits
  WINDOW visit AS (PARTITION BY site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE ORDER BY created_at, id)
), acted AS (
  SELECT DISTINCT site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE AS day, true AS acted FROM custom_events
)
SELECT site, source, count(*) AS visits, sum(views)::BIGINT AS pageviews,
       count(*) FILTER (views = 1) AS bounces, count(acted) AS converted
FROM placed LEFT JOIN acted USING (site, visitor_hash, day) WHERE place = 1 GROUP BY site, source
