-- A stopped and restarted visit load leaves the log as one uninterrupted load.
SELECT id, message, created_at FROM visits
UNION ALL
SELECT id, message, created_at FROM ({{visit_client_run}})
