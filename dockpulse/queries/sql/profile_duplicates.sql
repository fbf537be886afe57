SELECT count() AS duplicated_rows
FROM (SELECT 1 FROM station_snapshots QUALIFY count() OVER (PARTITION BY station_id, tbin_utc) > 1)
