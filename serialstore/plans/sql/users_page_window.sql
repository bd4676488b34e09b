-- The default page of the users listing: ranks 101 to 125 by id.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY id) AS pos, id, full_name, email, age, created_at FROM users
) WHERE pos > 100 AND pos <= 125
