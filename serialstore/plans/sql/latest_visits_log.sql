-- The five highest-id visits after the load, as log lines.
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS pos, id,
       '  #' || id || '  ' || message || '  (' ||
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN '' ELSE strftime(created_at AT TIME ZONE 'UTC', '.%f') END ||
       '+00:00)' AS line
FROM (SELECT * FROM ({{visits_after_load}}) ORDER BY id DESC LIMIT 5)
