WITH marked AS (
    SELECT
        *,
        (name, lat, lon, capacity) IS DISTINCT FROM
            lag((name, lat, lon, capacity)) OVER (PARTITION BY station_id ORDER BY time_bin)
            AS is_new
    FROM readings
    WHERE name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND capacity IS NOT NULL
),
numbered AS (
    SELECT *, count() FILTER (is_new) OVER (PARTITION BY station_id ORDER BY time_bin) AS version
    FROM marked
)
SELECT
    station_id, version, name AS station_name, lat AS latitude, lon AS longitude, capacity,
    min(time_bin) AS valid_from,
    lead(min(time_bin)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
    count() AS readings
FROM numbered
GROUP BY station_id, version, name, lat, lon, capacity
