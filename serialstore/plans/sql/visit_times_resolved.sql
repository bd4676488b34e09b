-- Stored time of every visit arrival, and whether the run's start time filled it.
SELECT a.seq, a.run_id, coalesce(a.created_at, r.started_at) AS created_at, a.created_at IS NULL AS defaulted
FROM (SELECT DISTINCT ON (seq) * FROM visit_batches ORDER BY seq) a
LEFT JOIN load_runs r USING (run_id)
