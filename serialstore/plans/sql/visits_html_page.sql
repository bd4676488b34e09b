-- The visits page rows: header at pos 0, then one escaped <tr> per visit by id.
SELECT 0 AS pos, '<tr><th>id</th><th>message</th><th>created_at</th></tr>' AS html
UNION ALL
SELECT row_number() OVER (ORDER BY id),
       '<tr><td>' || id || '</td><td>' ||
       replace(replace(replace(replace(replace(message, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') ||
       '</td><td>' || strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN '' ELSE strftime(created_at AT TIME ZONE 'UTC', '.%f') END ||
       '+00:00</td></tr>'
FROM visits
