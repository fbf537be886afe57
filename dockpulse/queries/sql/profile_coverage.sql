SELECT
    min(ts_utc) AS earliest_ts,
    max(ts_utc) AS latest_ts,
    count(DISTINCT tbin_utc) AS time_bins,
    count(DISTINCT station_id) AS stations
FROM station_snapshots
