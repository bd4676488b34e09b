-- Stored visit rows that break the log's constraints.
SELECT id, 'id_null' AS rule, count(*) AS rows FROM visits WHERE id IS NULL GROUP BY id
UNION ALL SELECT id, 'id_repeated', count(*) FROM visits WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL SELECT id, 'message_null', count(*) FROM visits WHERE message IS NULL GROUP BY id
UNION ALL SELECT id, 'created_at_null', count(*) FROM visits WHERE created_at IS NULL GROUP BY id
