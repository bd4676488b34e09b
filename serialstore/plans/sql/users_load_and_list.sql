-- Every user after the load, ranked by id.
SELECT row_number() OVER (ORDER BY id) AS pos, id, full_name, email, age
FROM ({{users_after_load}})
