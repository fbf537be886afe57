SELECT
    ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name,
    temp_C, precip_mm, wind_mps,
    is_inconsistent AS has_inconsistent_bike_total,
    is_over AS has_bikes_over_capacity,
    is_negative AS has_negative_count
FROM history
