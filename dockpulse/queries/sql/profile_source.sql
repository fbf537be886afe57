SELECT 'shape' AS section, 'rows' AS item, count() AS value FROM station_snapshots
UNION ALL SELECT 'shape', 'columns', count() FROM (DESCRIBE station_snapshots)
UNION ALL SELECT 'coverage', 'earliest_ts', min(ts_utc) FROM station_snapshots
UNION ALL SELECT 'coverage', 'latest_ts', max(ts_utc) FROM station_snapshots
UNION ALL SELECT 'coverage', 'time_bins', count(DISTINCT tbin_utc) FROM station_snapshots
UNION ALL SELECT 'coverage', 'stations', count(DISTINCT station_id) FROM station_snapshots
UNION ALL SELECT 'status', status, count() FROM station_snapshots GROUP BY status
UNION ALL SELECT 'missing', * FROM missing_values
UNION ALL SELECT 'validity', * FROM (UNPIVOT validity ON COLUMNS(*))
UNION ALL SELECT 'duplicates', 'rows', count() FROM (
    SELECT 1 FROM station_snapshots QUALIFY count() OVER (PARTITION BY station_id, tbin_utc) > 1
)
