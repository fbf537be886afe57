SELECT
    station_id,
    isodow(local_date) >= 6 AS is_weekend,
    count() AS days,
    sum(weight)::BIGINT AS steps,
    last(docks ORDER BY local_date) AS capacity,
    sum(fall * weight) / steps AS bikes_needed,
    sum(rise * weight) / steps AS docks_needed,
    greatest(
        0, least(capacity, (capacity * steps + sum((fall - rise) * weight)) // (2 * steps))
    )::BIGINT AS target_bikes
FROM (
    SELECT
        station_id, local_date, last(capacity ORDER BY time_bin) AS docks, count() AS weight,
        -least(0, min(drift)) AS fall, greatest(0, max(drift)) AS rise
    FROM (
        SELECT
            station_id, capacity, time_bin, local_time::DATE AS local_date,
            sum(if(abs(change) < 8, change, 0))
                OVER (PARTITION BY station_id, local_date ORDER BY time_bin) AS drift
        FROM readings
        WHERE change IS NOT NULL
    )
    GROUP BY station_id, local_date
)
GROUP BY station_id, is_weekend
