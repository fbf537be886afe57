WITH service AS (
    SELECT station_id, min(time_bin) AS first_bin, max(time_bin) AS last_bin
    FROM readings
    GROUP BY ALL
),
grid AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTE, min(first_bin)), max(last_bin), INTERVAL 5 MINUTE
    )) AS step
    FROM service
)
SELECT *, reporting_stations / nullif(expected_stations, 0) AS completeness
FROM (
    SELECT
        step AS time_bin,
        (SELECT count() FROM service WHERE step BETWEEN first_bin AND last_bin)
            AS expected_stations,
        (SELECT count() FROM readings WHERE readings.time_bin = step) AS reporting_stations
    FROM grid
    WHERE step >= (SELECT min(first_bin) FROM service)
)
