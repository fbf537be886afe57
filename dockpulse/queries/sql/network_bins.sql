SELECT * FROM bins
