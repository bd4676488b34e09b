-- The users table after the sign-up load: stored rows plus inserted rows.
SELECT id, full_name, email, age, created_at FROM users
UNION ALL
SELECT id, full_name, email, age, created_at FROM ({{users_seed_load}})
