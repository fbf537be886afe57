SELECT * EXCLUDE (scope) FROM hourly_marts WHERE scope = 'both'
