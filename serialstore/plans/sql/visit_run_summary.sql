-- After each accepted visit run with rows: the log's count and its five highest ids.
WITH ins AS (SELECT * FROM ({{visit_client_run}})),
per_run AS (SELECT run_id, count(*) AS n FROM ins GROUP BY run_id),
run_top AS (SELECT run_id, id FROM ins QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) <= 5),
stored_top AS (SELECT id FROM visits ORDER BY id DESC LIMIT 5),
candidates AS (
  SELECT p.run_id, t.id FROM per_run p JOIN run_top t ON t.run_id <= p.run_id
  UNION ALL
  SELECT p.run_id, s.id FROM per_run p CROSS JOIN stored_top s
), latest AS (
  SELECT run_id, list(id ORDER BY id DESC)[1:5] AS latest_ids
  FROM (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) <= 5)
  GROUP BY run_id
)
SELECT p.run_id, (SELECT count(*) FROM visits) + sum(p.n) OVER (ORDER BY p.run_id) AS total, l.latest_ids
FROM per_run p JOIN latest l USING (run_id)
