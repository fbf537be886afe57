SELECT station_id, first_observation_at, last_observation_at FROM stations
