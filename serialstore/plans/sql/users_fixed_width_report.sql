-- The users report after the load: rules, header, one padded line per user.
WITH u AS (SELECT * FROM ({{users_after_load}})),
cells AS (
  SELECT id,
         CAST(id AS VARCHAR) AS c_id, full_name AS c_name, email AS c_email,
         coalesce(CAST(age AS VARCHAR), '') AS c_age
  FROM u
), lines AS (
  SELECT row_number() OVER (ORDER BY id) + 3 AS pos,
         (CASE WHEN length(c_id) >= 3 THEN c_id ELSE lpad(c_id, 3, ' ') END) || '  ' ||
         (CASE WHEN length(c_name) >= 20 THEN c_name ELSE rpad(c_name, 20, ' ') END) || ' ' ||
         (CASE WHEN length(c_email) >= 22 THEN c_email ELSE rpad(c_email, 22, ' ') END) || ' ' ||
         (CASE WHEN length(c_age) >= 3 THEN c_age ELSE lpad(c_age, 3, ' ') END) AS line
  FROM cells
)
SELECT 1 AS pos, repeat('-', 55) AS line
UNION ALL SELECT 2, ' id  ' || rpad('full_name', 20, ' ') || ' ' || rpad('email', 22, ' ') || ' age'
UNION ALL SELECT 3, repeat('-', 55)
UNION ALL SELECT pos, line FROM lines
UNION ALL SELECT count(*) + 4, repeat('-', 55) FROM u
