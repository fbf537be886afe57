SELECT station_id, record_id, observed_at, bikes, ebike, capacity, state
FROM feed
WHERE station_id IS NOT NULL AND ts_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC, record_id DESC) = 1
