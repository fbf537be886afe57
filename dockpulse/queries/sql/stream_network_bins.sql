SELECT * EXCLUDE (scope, temperature_c, precipitation_mm, wind_speed_mps)
FROM scoped_bins
WHERE scope = 'on_time'
