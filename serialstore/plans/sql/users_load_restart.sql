-- A stopped and restarted sign-up load leaves users as one uninterrupted load.
SELECT * FROM ({{users_after_load}})
