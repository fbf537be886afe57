SELECT
    station_id,
    dayname(local_time) AS weekday_name,
    hour(local_time) AS local_hour,
    count() FILTER (is_operational) AS operational_readings,
    count() FILTER (is_empty) / nullif(operational_readings, 0) AS empty_rate,
    count() FILTER (is_full) / nullif(operational_readings, 0) AS full_rate,
    avg(bikes / capacity) FILTER (is_valid AND capacity > 0) AS avg_occupancy
FROM readings
GROUP BY station_id, weekday_name, local_hour
