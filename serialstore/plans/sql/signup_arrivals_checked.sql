-- One row per sign-up arrival with the trailing-space cut applied and a flag
-- for arrivals that break a users rule.
SELECT seq, run_id, age,
       CASE WHEN length(full_name) > 120 AND length(rtrim(full_name, ' ')) <= 120
            THEN substr(full_name, 1, 120) ELSE full_name END AS full_name,
       CASE WHEN length(email) > 120 AND length(rtrim(email, ' ')) <= 120
            THEN substr(email, 1, 120) ELSE email END AS email,
       (full_name IS NULL OR email IS NULL
        OR length(rtrim(full_name, ' ')) > 120 OR length(rtrim(email, ' ')) > 120
        OR coalesce(age < -2147483648 OR age > 2147483647, false)) AS bad
FROM (SELECT DISTINCT ON (seq) * FROM signup_batches ORDER BY seq)
