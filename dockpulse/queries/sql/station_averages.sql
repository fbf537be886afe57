SELECT station_id, avg_available_bikes, avg_available_docks, avg_capacity FROM stations
