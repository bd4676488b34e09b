-- Emails a plain append of every sign-up would repeat.
WITH per_email AS (
  SELECT email, count(*) AS arrivals
  FROM ({{signup_arrivals_checked}}) WHERE email IS NOT NULL GROUP BY email
), stored AS (SELECT DISTINCT email FROM users)
SELECT p.email, (s.email IS NOT NULL) AS stored, p.arrivals
FROM per_email p LEFT JOIN stored s ON p.email = s.email
WHERE s.email IS NOT NULL OR p.arrivals >= 2
