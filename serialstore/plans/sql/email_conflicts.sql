-- Valid arrivals of accepted runs that the load skips, and why.
WITH checked AS (SELECT * FROM ({{signup_arrivals_checked}})),
accepted AS (
  SELECT * FROM checked
  WHERE run_id NOT IN (SELECT run_id FROM checked GROUP BY run_id HAVING bool_or(bad))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY run_id, seq) AS arrival FROM accepted
)
SELECT seq, email,
       CASE WHEN email IN (SELECT email FROM users) THEN 'stored' ELSE 'repeated' END AS reason
FROM ranked
WHERE email IN (SELECT email FROM users) OR arrival > 1
