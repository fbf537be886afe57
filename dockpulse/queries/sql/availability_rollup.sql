SELECT
    rebalancing_priority_level AS priority_level,
    dayname(local_time) AS weekday_name,
    hour(local_time) AS local_hour,
    count(DISTINCT station_id) AS stations,
    count() AS observations,
    count() FILTER (is_operational) AS operational_observations,
    count() FILTER (is_empty) AS empty_observations,
    count() FILTER (is_full) AS full_observations,
    avg(is_issue::DOUBLE) FILTER (is_operational) AS issue_rate
FROM history
JOIN (SELECT station_id, rebalancing_priority_level FROM stations) USING (station_id)
WHERE time_bin IS NOT NULL
GROUP BY CUBE (priority_level, weekday_name, local_hour)
HAVING count() > 0
