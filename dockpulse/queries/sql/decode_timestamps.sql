SELECT
    *, make_timestamp(ts_utc // 1000) AS observed_at, make_timestamp(tbin_utc // 1000) AS time_bin
FROM station_snapshots
