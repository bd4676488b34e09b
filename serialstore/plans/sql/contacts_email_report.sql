-- Contacts per email, those without one under null.
SELECT email, count(*) AS contacts FROM contacts GROUP BY email
