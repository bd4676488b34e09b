-- Every sign-up arrival as a contact, numbered in arrival order after the highest id.
SELECT (SELECT coalesce(max(id), 0) FROM contacts) + row_number() OVER (ORDER BY seq) AS id, full_name AS name, email
FROM (SELECT DISTINCT ON (seq) * FROM signup_batches ORDER BY seq)
