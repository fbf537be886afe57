SELECT * EXCLUDE (scope) FROM hourly_marts WHERE scope = 'feed' AND hour_start_utc IS NOT NULL
