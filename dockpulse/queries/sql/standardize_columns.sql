SELECT *
FROM station_snapshots AS renamed (
    ts_utc, tbin_utc, station_id, available_bikes, capacity, available_mechanical_bikes,
    available_ebikes, status, latitude, longitude, station_name, temperature_c, precipitation_mm,
    wind_speed_mps
)
