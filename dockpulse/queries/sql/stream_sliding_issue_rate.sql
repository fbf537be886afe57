SELECT
    station_id,
    time_bucket(INTERVAL 15 MINUTE, time_bin) - to_minutes(earlier) AS window_start,
    count() AS observations,
    count() FILTER (is_operational) AS operational_observations,
    count() FILTER (is_issue) AS issue_observations,
    avg(is_issue::DOUBLE) FILTER (is_operational) AS issue_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM on_time WHERE station_id IS NOT NULL)
GROUP BY ALL
