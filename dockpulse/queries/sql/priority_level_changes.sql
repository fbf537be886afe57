WITH days AS (
    SELECT
        station_id,
        local_time::DATE AS local_date,
        round(100 * avg(is_issue::DOUBLE) FILTER (is_operational) * 100) / 100 AS score,
        CASE
            WHEN score IS NULL THEN 'NO_OPERATIONAL_DATA'
            WHEN score < 5 THEN 'LOW'
            WHEN score < 10 THEN 'MEDIUM'
            ELSE 'HIGH'
        END AS level
    FROM history
    WHERE station_id IS NOT NULL AND time_bin IS NOT NULL
    GROUP BY station_id, local_date
)
SELECT
    day.station_id, day.local_date, earlier.local_date AS previous_date,
    earlier.level AS previous_level, day.level, earlier.score AS previous_score, day.score
FROM days AS day
ASOF JOIN days AS earlier
    ON day.station_id = earlier.station_id AND day.local_date > earlier.local_date
WHERE day.level <> earlier.level
