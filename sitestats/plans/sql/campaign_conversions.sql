-- Each event joined to the latest campaign pageview of its visitor that is not after it.
WITH credited AS (
  SELECT e.id, e.name, e.visitor_hash, h.utm_source, h.utm_medium, h.utm_campaign,
         row_number() OVER (PARTITION BY e.id ORDER BY h.created_at DESC NULLS LAST, h.id DESC NULLS LAST) AS place
  FROM custom_events e LEFT JOIN hits h
    ON h.site = e.site AND h.visitor_hash = e.visitor_hash AND h.created_at <= e.created_at
   AND coalesce(h.utm_source, h.utm_medium, h.utm_campaign) IS NOT NULL
)
SELECT name, utm_source, utm_medium, utm_campaign, count(*) AS conversions, count(DISTINCT visitor_hash) AS visitors
FROM credited WHERE place = 1 GROUP BY ALL
