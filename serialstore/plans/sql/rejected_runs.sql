-- Runs rejected whole: any bad sign-up arrival, or any visit row with a null message.
WITH users_runs AS (
  SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE bad) AS bad_rows
  FROM ({{signup_arrivals_checked}}) GROUP BY run_id
), visit_runs AS (
  SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE message IS NULL) AS bad_rows
  FROM (SELECT DISTINCT ON (seq) * FROM visit_batches ORDER BY seq) GROUP BY run_id
), runs AS (
  SELECT * FROM users_runs UNION ALL SELECT * FROM visit_runs
)
SELECT b.run_id, r.target, b.rows, b.bad_rows
FROM runs b JOIN load_runs r USING (run_id)
WHERE b.bad_rows > 0
