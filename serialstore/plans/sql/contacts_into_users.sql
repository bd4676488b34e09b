-- Contacts as one further load into users, in id order: outcome and the user that has the email.
WITH cut AS (
  SELECT id,
         CASE WHEN length(name) > 120 AND length(rtrim(name, ' ')) <= 120 THEN substr(name, 1, 120) ELSE name END AS name,
         CASE WHEN length(email) > 120 AND length(rtrim(email, ' ')) <= 120 THEN substr(email, 1, 120) ELSE email END AS email
  FROM contacts
), good AS (
  SELECT id, email,
         (SELECT coalesce(max(id), 0) FROM users) + (SELECT count(DISTINCT seq) FROM signup_batches)
           + row_number() OVER (ORDER BY id) AS drawn
  FROM cut WHERE length(name) <= 120 AND length(email) <= 120
), held AS (
  SELECT g.id, u.id AS user_id, first_value(g.drawn) OVER (PARTITION BY g.email ORDER BY g.id) AS first_drawn, g.drawn
  FROM good g LEFT JOIN ({{users_after_load}}) u USING (email)
)
SELECT id AS contact_id, CASE WHEN user_id IS NULL AND drawn = first_drawn THEN 'inserted' ELSE 'known' END AS outcome,
       coalesce(user_id, first_drawn) AS user_id
FROM held
UNION ALL
SELECT id, 'set aside', NULL FROM contacts WHERE id NOT IN (SELECT id FROM good)
