SELECT
    *,
    (epoch_us(next_bin) - epoch_us(last_bin)) // 60000000 - 5 AS silent_minutes,
    (SELECT count() FROM bins WHERE time_bin > last_bin AND time_bin < next_bin) AS network_bins
FROM (
    SELECT station_id, time_bin AS last_bin, next_bin
    FROM readings
    WHERE next_bin > time_bin + INTERVAL 5 MINUTE
)
