-- Stored users rows that break the table's constraints.
SELECT id, 'id_null' AS rule, count(*) AS rows FROM users WHERE id IS NULL GROUP BY id
UNION ALL SELECT id, 'id_repeated', count(*) FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT id, 'full_name_null', count(*) FROM users WHERE full_name IS NULL GROUP BY id
UNION ALL SELECT id, 'email_null', count(*) FROM users WHERE email IS NULL GROUP BY id
UNION ALL SELECT id, 'created_at_null', count(*) FROM users WHERE created_at IS NULL GROUP BY id
UNION ALL SELECT id, 'full_name_too_long', count(*) FROM users WHERE length(full_name) > 120 GROUP BY id
UNION ALL SELECT id, 'email_too_long', count(*) FROM users WHERE length(email) > 120 GROUP BY id
UNION ALL SELECT id, 'email_repeated', count(*) FROM users
  WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2)
  GROUP BY id
