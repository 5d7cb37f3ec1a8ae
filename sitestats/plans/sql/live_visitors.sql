-- Distinct visitors with created_at or last_active_at in [as_of - 30 min, as_of].
SELECT count(DISTINCT visitor_hash) AS visitors
FROM hits
WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-30 19:30:00+00' AND TIMESTAMPTZ '2026-06-30 20:00:00+00'
   OR last_active_at BETWEEN TIMESTAMPTZ '2026-06-30 19:30:00+00' AND TIMESTAMPTZ '2026-06-30 20:00:00+00'
