SELECT hour_start_utc, avg_temperature_c, avg_precipitation_mm, avg_wind_speed_mps FROM hourly
