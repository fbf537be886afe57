SELECT time_bin, temperature_c, precipitation_mm, wind_speed_mps FROM bins
