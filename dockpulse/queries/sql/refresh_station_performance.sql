SELECT * EXCLUDE (scope) FROM station_marts WHERE scope = 'both'
