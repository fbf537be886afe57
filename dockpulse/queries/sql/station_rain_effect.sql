SELECT
    station_id,
    count(DISTINCT local_hour) AS matched_hours,
    count() AS wet_readings,
    avg(is_issue::DOUBLE) AS wet_issue_rate,
    avg(dry_share) AS dry_issue_rate
FROM (
    SELECT station_id, hour(local_time) AS local_hour, is_issue
    FROM readings
    WHERE is_operational AND isfinite(precip_mm) AND precip_mm > 0
)
JOIN (
    SELECT station_id, hour(local_time) AS local_hour, avg(is_issue::DOUBLE) AS dry_share
    FROM readings
    WHERE is_operational AND precip_mm = 0
    GROUP BY ALL
) USING (station_id, local_hour)
GROUP BY station_id
