SELECT * FROM hourly
