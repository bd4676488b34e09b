-- Arrivals of rejected runs: the good ones as one further load, the bad ones set aside.
WITH checked AS (
  SELECT * FROM ({{signup_arrivals_checked}})
), lost AS (
  SELECT * FROM checked WHERE run_id IN (SELECT run_id FROM checked WHERE bad)
), good AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM users) + (SELECT count(*) FROM checked) + row_number() OVER (ORDER BY seq) AS id,
         row_number() OVER (PARTITION BY email ORDER BY seq) = 1
           AND email NOT IN (SELECT email FROM ({{users_after_load}})) AS added
  FROM lost WHERE NOT bad
)
SELECT seq, run_id, CASE WHEN added THEN 'inserted' ELSE 'known' END AS outcome, CASE WHEN added THEN id END AS id FROM good
UNION ALL
SELECT seq, run_id, 'bad', NULL FROM lost WHERE bad
