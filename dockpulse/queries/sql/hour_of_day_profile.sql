SELECT
    observation_hour,
    count() AS hours,
    avg(empty_station_rate) AS avg_empty_rate,
    avg(full_station_rate) AS avg_full_rate,
    avg(availability_issue_rate) AS avg_issue_rate
FROM known_hours
GROUP BY observation_hour
