-- Loading the same sign-ups twice leaves users as one load does.
SELECT * FROM ({{users_after_load}})
