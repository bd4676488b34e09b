-- Rows in the visit log after the load.
SELECT count(*) AS total FROM ({{visits_after_load}})
