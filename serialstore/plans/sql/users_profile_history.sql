-- Every name and age that a user had: the stored row, then each skipped sign-up that changes one of them.
WITH said AS (
  SELECT id AS user_id, NULL AS seq, full_name, age, created_at AS valid_from FROM ({{users_after_load}})
  UNION ALL
  SELECT u.id, s.seq, s.full_name, s.age, r.started_at
  FROM ({{email_conflicts}}) c
  JOIN ({{signup_arrivals_checked}}) s USING (seq)
  JOIN ({{users_after_load}}) u ON u.email = s.email
  LEFT JOIN load_runs r ON r.run_id = s.run_id
), compared AS (
  SELECT *, seq IS NULL
         OR full_name IS DISTINCT FROM lag(full_name) OVER earlier
         OR age IS DISTINCT FROM lag(age) OVER earlier AS opens
  FROM said WINDOW earlier AS (PARTITION BY user_id ORDER BY seq NULLS FIRST)
)
SELECT user_id, row_number() OVER held AS version, full_name, age, valid_from, lead(valid_from) OVER held AS valid_to
FROM compared WHERE opens
WINDOW held AS (PARTITION BY user_id ORDER BY seq NULLS FIRST)
