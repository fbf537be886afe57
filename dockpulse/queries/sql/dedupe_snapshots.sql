SELECT
    ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name,
    temp_C, precip_mm, wind_mps, rows_merged
FROM readings
JOIN (SELECT station_id, time_bin, count() AS rows_merged FROM history GROUP BY ALL)
    USING (station_id, time_bin)
