SELECT * EXCLUDE (scope, record_id) FROM staged WHERE scope = 'history'
