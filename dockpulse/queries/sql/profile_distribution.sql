SELECT status AS value, count() AS row_count FROM station_snapshots GROUP BY status
