SELECT station_id, time_bin AS last_seen_bin, next_bin AS back_bin
FROM scoped_readings
WHERE scope = 'on_time'
QUALIFY coalesce(next_bin, max(time_bin) OVER ()) > time_bin + INTERVAL 30 MINUTE
