-- Tracked sites and lower-cased allow-list entries, positioned by lower-cased name then name.
WITH s AS (
  SELECT site FROM hits WHERE site IS NOT NULL AND site <> ''
  UNION
  SELECT lower(domain) FROM site_domains WHERE domain IS NOT NULL
)
SELECT site, row_number() OVER (ORDER BY lower(site), site)::INTEGER AS position FROM s
