SELECT
    station_id,
    readings.time_bin + to_minutes(age) AS time_bin,
    readings.time_bin AS source_bin,
    status, bikes, capacity,
    age > 0 AS is_filled
FROM (SELECT *, unnest([0, 5, 10, 15, 20, 25, 30]) AS age FROM readings) AS readings
WHERE age = 0 OR readings.time_bin + to_minutes(age) < next_bin
