-- Every contacts row, unchanged.
SELECT id, name, email FROM contacts
