SELECT status, count() AS record_count, count(DISTINCT station_id) AS stations
FROM history
WHERE NOT is_operational AND NOT is_closed
GROUP BY status
