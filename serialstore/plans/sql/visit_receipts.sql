-- One insert receipt line per appended visit.
SELECT id,
       'Вставлена запись: id=' || id || ', message=''' || message || ''', at=' ||
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN '' ELSE strftime(created_at AT TIME ZONE 'UTC', '.%f') END ||
       '+00:00' AS line
FROM ({{visit_client_run}})
