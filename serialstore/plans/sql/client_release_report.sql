-- Runs, hosts, rejections and rows added per client version and target table.
WITH bad AS (SELECT run_id, bad_rows FROM ({{rejected_runs}}))
SELECT r.app_version, r.target, count(*) AS runs, count(DISTINCT r.host) AS hosts,
       min(r.started_at) AS first_run_at, max(r.started_at) AS last_run_at,
       count(*) FILTER (WHERE NOT a.accepted) AS rejected_runs, CAST(sum(a.rows) AS BIGINT) AS arrivals,
       CAST(coalesce(sum(b.bad_rows), 0) AS BIGINT) AS bad_arrivals, CAST(sum(a.inserted) AS BIGINT) AS inserted
FROM load_runs r JOIN ({{load_audit}}) a ON a.run_id = r.run_id LEFT JOIN bad b ON b.run_id = r.run_id
GROUP BY r.app_version, r.target
