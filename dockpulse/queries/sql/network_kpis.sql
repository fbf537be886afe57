SELECT
    count() AS stations,
    count() FILTER (rebalancing_priority_level = 'HIGH') AS high_priority_stations,
    avg(availability_issue_rate) AS avg_issue_rate,
    max(availability_issue_rate) AS max_issue_rate
FROM known_stations
