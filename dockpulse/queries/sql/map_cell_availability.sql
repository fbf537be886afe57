SELECT
    floor(positions.lat * 100)::BIGINT AS cell_y,
    floor(positions.lon * 100)::BIGINT AS cell_x,
    hour(local_time) AS local_hour,
    count(DISTINCT station_id) AS stations,
    count() FILTER (is_operational) AS operational_readings,
    count() FILTER (is_empty) / nullif(operational_readings, 0) AS empty_rate,
    count() FILTER (is_full) / nullif(operational_readings, 0) AS full_rate
FROM readings
JOIN positions USING (station_id)
GROUP BY cell_y, cell_x, local_hour
