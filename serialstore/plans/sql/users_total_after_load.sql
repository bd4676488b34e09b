-- Number of users after the sign-up load.
SELECT count(*) AS total FROM ({{users_after_load}})
