-- Rows of a visit are numbered; a move joins one row to the next, and both ends join to nothing.
WITH placed AS (
  SELECT site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE AS day, page_path,
         row_number() OVER (PARTITION BY site, visitor_hash, (created_at AT TIME ZONE 'UTC')::DATE
                            ORDER BY created_at, id) AS place
  FROM hits
), moves AS (
  SELECT coalesce(a.site, b.site) AS site, coalesce(a.visitor_hash, b.visitor_hash) AS visitor,
         coalesce(a.day, b.day) AS day, a.page_path AS from_page, b.page_path AS to_page
  FROM placed a FULL JOIN placed b
    ON a.site = b.site AND a.visitor_hash = b.visitor_hash AND a.day = b.day AND a.place + 1 = b.place
)
SELECT site, from_page, to_page, count(*) AS moves, count(DISTINCT (visitor, day)) AS visits
FROM moves GROUP BY ALL
