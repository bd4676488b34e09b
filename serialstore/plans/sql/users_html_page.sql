-- The users page rows: header at pos 0, then one escaped <tr> per user by id.
WITH esc AS (
  SELECT id, age, created_at,
         replace(replace(replace(replace(replace(full_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS full_name,
         replace(replace(replace(replace(replace(email, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS email
  FROM users
)
SELECT 0 AS pos, '<tr><th>id</th><th>ФИО</th><th>Email</th><th>Возраст</th><th>Создан</th></tr>' AS html
UNION ALL
SELECT row_number() OVER (ORDER BY id),
       '<tr><td>' || id || '</td><td>' || full_name || '</td><td>' || email || '</td><td>' ||
       coalesce(CAST(age AS VARCHAR), '') || '</td><td>' ||
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') ||
       CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN '' ELSE strftime(created_at AT TIME ZONE 'UTC', '.%f') END ||
       '+00:00</td></tr>'
FROM esc
