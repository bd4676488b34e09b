-- Stored users whose email matches another stored email except for letter case.
WITH folded AS (SELECT id, email, lower(email) AS email_folded FROM users),
groups AS (
  SELECT email_folded, count(*) AS users FROM folded
  GROUP BY email_folded HAVING count(DISTINCT email) >= 2
)
SELECT f.email_folded, f.id, f.email, g.users FROM folded f JOIN groups g USING (email_folded)
