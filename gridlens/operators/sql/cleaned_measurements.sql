SELECT * FROM measurements WHERE value IS NOT NULL
