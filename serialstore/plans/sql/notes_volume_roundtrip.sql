-- Every notes row, unchanged.
SELECT id, text FROM notes
