SELECT station_id, station_name, latitude, longitude FROM stations
