SELECT
    delivery_id,
    count() AS row_count,
    count() FILTER (lacks_key) AS missing_key_rows,
    count() - count() FILTER (is_operational OR is_closed) AS bad_status_rows,
    count(DISTINCT (station_id, time_bin)) FILTER (copies > 1) AS repeated_keys,
    if(greatest(missing_key_rows, bad_status_rows, repeated_keys) = 0, 'accepted', 'held') AS action
FROM (SELECT *, count() OVER (PARTITION BY delivery_id, station_id, time_bin) AS copies FROM feed)
GROUP BY delivery_id
