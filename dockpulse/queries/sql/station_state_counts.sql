SELECT station_id, COLUMNS('^(total|operational|closed|empty|full)_observations$') FROM stations
