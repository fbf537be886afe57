SELECT * EXCLUDE (scope) FROM staged WHERE scope = 'feed'
