-- Every (sign-up arrival, users rule) broken.
WITH a AS (SELECT DISTINCT ON (seq) * FROM signup_batches ORDER BY seq)
SELECT seq, run_id, 'full_name_null' AS rule FROM a WHERE full_name IS NULL
UNION ALL SELECT seq, run_id, 'email_null' FROM a WHERE email IS NULL
UNION ALL SELECT seq, run_id, 'full_name_too_long' FROM a WHERE length(rtrim(full_name, ' ')) > 120
UNION ALL SELECT seq, run_id, 'email_too_long' FROM a WHERE length(rtrim(email, ' ')) > 120
UNION ALL SELECT seq, run_id, 'age_out_of_range' FROM a WHERE age < -2147483648 OR age > 2147483647
