-- Streaming the sign-ups inserts the same rows as the batch load.
WITH checked AS (
  SELECT c.*, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id
  FROM ({{signup_arrivals_checked}}) c
), accepted AS (
  SELECT * FROM checked
  WHERE run_id NOT IN (SELECT run_id FROM checked GROUP BY run_id HAVING bool_or(bad))
), firsts AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY run_id, seq) = 1
)
SELECT f.id, f.run_id, f.seq, f.full_name, f.email, CAST(f.age AS INTEGER) AS age,
       r.started_at AS created_at
FROM firsts f JOIN load_runs r USING (run_id)
WHERE f.email NOT IN (SELECT email FROM users)
