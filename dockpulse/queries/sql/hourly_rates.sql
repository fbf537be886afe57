SELECT hour_start_utc, COLUMNS('_rate') FROM hourly
