SELECT
    station_id,
    kind,
    hour(local_time) AS peak_hour,
    count() AS operational_readings,
    avg((state = kind)::DOUBLE) AS peak_rate
FROM (SELECT *, unnest(['empty', 'full']) AS kind FROM readings WHERE is_operational)
GROUP BY station_id, kind, peak_hour
HAVING peak_rate > 0
QUALIFY row_number() OVER (PARTITION BY station_id, kind ORDER BY peak_rate DESC, peak_hour) = 1
