SELECT
    metric,
    row_number() OVER (PARTITION BY metric ORDER BY rate DESC NULLS LAST, station_id) AS rank,
    station_id, station_name, rate
FROM (
    SELECT
        station_id,
        station_name,
        unnest(['issue', 'empty', 'full']) AS metric,
        unnest([availability_issue_rate, empty_rate, full_rate]) AS rate
    FROM known_stations
)
QUALIFY rank <= 10
