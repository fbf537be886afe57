SELECT
    *,
    make_timestamp(ts_utc // 1000) AS observed_at,
    make_timestamp(tbin_utc // 1000) AS time_bin,
    time_bin::DATE AS observation_date,
    hour(time_bin) AS observation_hour,
    dayname(time_bin) AS weekday_name
FROM station_snapshots
