-- New users and visits per UTC day after both loads, with running totals.
WITH created AS (
  SELECT created_at, 1 AS u, 0 AS v FROM ({{users_after_load}})
  UNION ALL
  SELECT created_at, 0, 1 FROM ({{visits_after_load}})
), days AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(u) AS new_users, sum(v) AS new_visits
  FROM created GROUP BY day
)
SELECT day, CAST(new_users AS BIGINT), CAST(new_visits AS BIGINT),
       CAST(sum(new_users) OVER (ORDER BY day) AS BIGINT), CAST(sum(new_visits) OVER (ORDER BY day) AS BIGINT)
FROM days
