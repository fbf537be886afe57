SELECT
    station_id,
    rebalancing_priority_score AS raw_score,
    rebalancing_priority_level AS raw_level,
    coalesce(kept, 0) AS clean_readings,
    clean_score,
    CASE
        WHEN kept IS NULL THEN 'NO_OPERATIONAL_DATA'
        WHEN clean_score < 5 THEN 'LOW'
        WHEN clean_score < 10 THEN 'MEDIUM'
        ELSE 'HIGH'
    END AS clean_level,
    raw_level <> clean_level AS level_changed
FROM known_stations
LEFT JOIN (
    SELECT
        station_id, count() AS kept, round(100 * avg(is_issue::DOUBLE) * 100) / 100 AS clean_score
    FROM readings
    WHERE is_valid AND NOT is_inconsistent
    GROUP BY station_id
) USING (station_id)
