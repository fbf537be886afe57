SELECT
    row_number() OVER (ORDER BY rebalancing_priority_score DESC, station_id) AS rank,
    station_id, station_name, latitude, longitude, empty_rate, full_rate,
    rebalancing_priority_score,
    ['docks', 'both', 'bikes'][sign(empty_observations - full_observations) + 2] AS need
FROM known_stations
WHERE rebalancing_priority_level = 'HIGH'
