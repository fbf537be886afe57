SELECT column_name, station_id, time_bin, observed_at
FROM (
    SELECT
        station_id, time_bin, observed_at,
        unnest([
            if(observed_at IS NULL, 'observed_at', NULL),
            if(time_bin IS NULL, 'time_bin', NULL),
            if(station_id IS NULL, 'station_id', NULL),
            if(name IS NULL, 'station_name', NULL),
            if(status IS NULL, 'status', NULL),
            if(is_empty IS NULL, 'is_empty', NULL),
            if(is_full IS NULL, 'is_full', NULL),
            if(is_closed IS NULL, 'is_closed', NULL)
        ]) AS column_name
    FROM history
)
WHERE column_name IS NOT NULL
