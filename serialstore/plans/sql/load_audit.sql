-- Every load run: arrivals, acceptance, rows inserted and the ids its arrivals drew.
WITH signup_numbered AS (
  SELECT c.*, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id
  FROM ({{signup_arrivals_checked}}) c
), visit_numbered AS (
  SELECT a.*, message IS NULL AS bad,
         (SELECT coalesce(max(id), 0) FROM visits) + row_number() OVER (ORDER BY seq) AS id
  FROM (SELECT DISTINCT ON (seq) * FROM visit_batches ORDER BY seq) a
), drawn AS (
  SELECT run_id, count(*) AS rows, NOT bool_or(bad) AS accepted, min(id) AS first_id, max(id) AS last_id
  FROM signup_numbered GROUP BY run_id
  UNION ALL
  SELECT run_id, count(*), NOT bool_or(bad), min(id), max(id) FROM visit_numbered GROUP BY run_id
), inserted AS (
  SELECT run_id, count(*) AS inserted FROM ({{users_seed_load}}) GROUP BY run_id
  UNION ALL
  SELECT run_id, count(*) FROM ({{visit_client_run}}) GROUP BY run_id
)
SELECT r.run_id, r.target, coalesce(d.rows, 0) AS rows, coalesce(d.accepted, true) AS accepted,
       coalesce(i.inserted, 0) AS inserted, d.first_id, d.last_id
FROM load_runs r
LEFT JOIN drawn d ON d.run_id = r.run_id
LEFT JOIN inserted i ON i.run_id = r.run_id
