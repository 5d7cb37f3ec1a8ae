-- Rows of a visit are numbered; each step looks for its page after the row of the step before.
WITH placed AS (
  SELECT site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE AS day, page_path AS page,
         row_number() OVER (PARTITION BY site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE
                            ORDER BY created_at, id) AS place
  FROM hits
), one AS (
  SELECT site, visitor_hash, day, min(place) AS place FROM placed WHERE page = '/' GROUP BY ALL
), two AS (
  SELECT p.site, p.visitor_hash, p.day, min(p.place) AS place
  FROM placed p JOIN one USING (site, visitor_hash, day) WHERE p.page = '/pricing' AND p.place > one.place GROUP BY ALL
), three AS (
  SELECT p.site, p.visitor_hash, p.day, min(p.place) AS place
  FROM placed p JOIN two USING (site, visitor_hash, day) WHERE p.page = '/contact' AND p.place > two.place GROUP BY ALL
), reached AS (
  SELECT site, 1 AS step FROM one UNION ALL SELECT site, 2 FROM two UNION ALL SELECT site, 3 FROM three
), total AS (SELECT site, count(*) AS visits FROM placed WHERE place = 1 GROUP BY site)
SELECT t.site, s.step, s.page, count(r.site) AS visits, count(r.site) / any_value(t.visits) AS share
FROM total t CROSS JOIN (VALUES (1, '/'), (2, '/pricing'), (3, '/contact')) s(step, page)
LEFT JOIN reached r ON r.site = t.site AND r.step = s.step GROUP BY t.site, s.step, s.page
