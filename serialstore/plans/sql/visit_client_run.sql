-- Rows the visit load appends: every arrival of runs without a null message,
-- ids by arrival rank after the highest stored id, missing times from the run.
WITH numbered AS (
  SELECT a.*, (SELECT coalesce(max(id), 0) FROM visits) + row_number() OVER (ORDER BY seq) AS id
  FROM (SELECT DISTINCT ON (seq) * FROM visit_batches ORDER BY seq) a
)
SELECT n.id, n.run_id, n.seq, n.message, coalesce(n.created_at, r.started_at) AS created_at
FROM numbered n JOIN load_runs r USING (run_id)
WHERE n.run_id NOT IN (SELECT run_id FROM numbered WHERE message IS NULL)
