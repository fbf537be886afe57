SELECT
    station_id,
    date_trunc('hour', time_bin) AS hour_start_utc,
    count() AS steps,
    sum(if(change > 0, change, 0))::BIGINT AS bikes_in,
    sum(if(change < 0, -change, 0))::BIGINT AS bikes_out,
    bikes_in - bikes_out AS net_change
FROM readings
WHERE change IS NOT NULL
GROUP BY station_id, hour_start_utc
