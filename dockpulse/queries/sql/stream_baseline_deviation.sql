SELECT record_id, feed.station_id, time_bin, bikes, usual_bikes, spread
FROM feed
JOIN (
    SELECT
        station_id,
        hour(local_time) AS local_hour,
        avg(bikes) AS usual_bikes,
        stddev_pop(bikes) AS spread
    FROM history
    WHERE is_valid
    GROUP BY ALL
    HAVING count() >= 12
) AS baseline ON baseline.station_id = feed.station_id AND local_hour = hour(local_time)
WHERE is_valid AND abs(bikes - usual_bikes) > greatest(5, 3 * spread)
