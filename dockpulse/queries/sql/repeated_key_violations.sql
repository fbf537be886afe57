SELECT DISTINCT
    station_id, time_bin, count() OVER (PARTITION BY station_id, time_bin) AS record_count
FROM history
QUALIFY record_count >= 2
