SELECT
    ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name,
    temp_C, precip_mm, wind_mps, record_id
FROM (FROM readings UNION ALL BY NAME FROM feed)
WHERE station_id IS NOT NULL AND time_bin IS NOT NULL
QUALIFY
    row_number() OVER (PARTITION BY station_id, time_bin ORDER BY ts_utc DESC, record_id DESC) = 1
