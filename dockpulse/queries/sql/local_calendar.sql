SELECT time_bin, hour_start_utc, hour_start_local, observation_date, observation_hour, weekday_name
FROM bins
LEFT JOIN hourly ON hour_start_utc = date_trunc('hour', time_bin)
