SELECT station_id, COLUMNS('_rate$') FROM stations
