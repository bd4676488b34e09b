-- Two loads of the same visit batches: the second takes every accepted row again,
-- its ids continuing after the highest id of the first.
WITH first_load AS (SELECT * FROM ({{visit_client_run}})),
second_base AS (
  SELECT greatest((SELECT coalesce(max(id), 0) FROM visits), (SELECT coalesce(max(id), 0) FROM first_load)) AS base
), ranks AS (
  SELECT seq, row_number() OVER (ORDER BY seq) AS rank FROM (SELECT DISTINCT seq FROM visit_batches)
)
SELECT id, 1 AS load, seq, message, created_at FROM first_load
UNION ALL
SELECT (SELECT base FROM second_base) + r.rank, 2, f.seq, f.message, f.created_at
FROM first_load f JOIN ranks r USING (seq)
