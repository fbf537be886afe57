SELECT
    station_id, station_name, closed_observations, total_observations, closed_rate,
    closed_observations = total_observations AS always_closed
FROM known_stations
WHERE closed_observations > 0
