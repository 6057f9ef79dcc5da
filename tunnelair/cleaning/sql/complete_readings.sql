SELECT * FROM complete
