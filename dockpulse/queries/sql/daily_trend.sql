SELECT
    observation_date,
    count() AS hours,
    avg(empty_station_rate) AS avg_empty_rate,
    avg(full_station_rate) AS avg_full_rate,
    avg(availability_issue_rate) AS avg_issue_rate,
    avg(avg_temperature_c) AS avg_temperature_c,
    avg(avg_precipitation_mm) AS avg_precipitation_mm
FROM known_hours
GROUP BY observation_date
