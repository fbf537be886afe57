WITH RECURSIVE reach (station_id, reached) AS (
    SELECT station_id, station_id FROM positions
    UNION
    SELECT neighbor_id, reached FROM reach JOIN distances USING (station_id) WHERE distance_m <= 300
)
SELECT
    station_id,
    zone_id,
    count() OVER zone AS zone_stations,
    sum(empty_observations + full_observations) OVER zone
        / nullif(sum(operational_observations) OVER zone, 0) AS zone_issue_rate
FROM (SELECT station_id, min(reached) AS zone_id FROM reach GROUP BY station_id)
JOIN stations USING (station_id)
WINDOW zone AS (PARTITION BY zone_id)
