-- The visit log after the load: stored rows plus appended rows.
SELECT id, message, created_at FROM visits
UNION ALL
SELECT id, message, created_at FROM ({{visit_client_run}})
