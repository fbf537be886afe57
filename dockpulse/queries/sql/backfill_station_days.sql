SELECT
    local_time::DATE AS local_date,
    station_id,
    count() AS total_observations,
    count() FILTER (is_operational) AS operational_observations,
    count() FILTER (is_empty) AS empty_observations,
    count() FILTER (is_full) AS full_observations,
    avg(is_issue::DOUBLE) FILTER (is_operational) AS issue_rate,
    bool_or(bool_or(source = 'snapshot_feed')) OVER (PARTITION BY local_date) AS rewritten
FROM scoped
WHERE scope = 'both' AND station_id IS NOT NULL AND time_bin IS NOT NULL
GROUP BY local_date, station_id
