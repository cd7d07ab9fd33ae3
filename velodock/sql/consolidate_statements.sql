SELECT * FROM statements
