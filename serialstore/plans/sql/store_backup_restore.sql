-- Rows of each table of the loaded store, and the id that its next insert draws.
SELECT 'users' AS "table", (SELECT count(*) FROM ({{users_after_load}})) AS rows,
       (SELECT coalesce(max(id), 0) FROM users) + (SELECT count(DISTINCT seq) FROM signup_batches) + 1 AS next_id
UNION ALL
SELECT 'visits', (SELECT count(*) FROM ({{visits_after_load}})),
       (SELECT coalesce(max(id), 0) FROM visits) + (SELECT count(DISTINCT seq) FROM visit_batches) + 1
UNION ALL
SELECT 'contacts', count(*), coalesce(max(id), 0) + 1 FROM contacts
UNION ALL
SELECT 'notes', count(*), coalesce(max(id), 0) + 1 FROM notes
