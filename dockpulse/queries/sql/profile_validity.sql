SELECT * FROM validity
