-- The id each sign-up arrival draws: highest stored id plus its rank by seq.
SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id
FROM (SELECT DISTINCT seq FROM signup_batches)
