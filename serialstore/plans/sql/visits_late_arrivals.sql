-- Visit arrivals timed before their run started, with the lateness in seconds.
SELECT a.seq, a.run_id, a.created_at, r.started_at,
       (epoch_us(r.started_at) - epoch_us(a.created_at)) // 1000000 AS late_seconds
FROM (SELECT DISTINCT ON (seq) * FROM visit_batches ORDER BY seq) a
JOIN load_runs r USING (run_id)
WHERE a.created_at IS NOT NULL AND a.created_at < r.started_at
