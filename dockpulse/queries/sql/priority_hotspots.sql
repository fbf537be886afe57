WITH RECURSIVE
urgent AS (
    SELECT station_id FROM positions JOIN stations USING (station_id)
    WHERE rebalancing_priority_level = 'HIGH'
),
links AS (
    FROM distances
    WHERE distance_m <= 500 AND station_id IN (FROM urgent) AND neighbor_id IN (FROM urgent)
),
cores AS (SELECT station_id FROM links GROUP BY station_id HAVING count() >= 2),
to_cores AS (FROM links WHERE neighbor_id IN (FROM cores)),
reach (station_id, reached) AS (
    SELECT station_id, station_id FROM cores
    UNION
    SELECT neighbor_id, reached FROM reach JOIN to_cores USING (station_id)
),
core_members AS (
    SELECT station_id, 'core' AS role, min(reached) AS hotspot_id FROM reach GROUP BY station_id
),
members AS (
    FROM core_members
    UNION ALL
    SELECT to_cores.station_id, 'border', first(hotspot_id ORDER BY distance_m, neighbor_id)
    FROM to_cores
    JOIN core_members ON core_members.station_id = neighbor_id
    WHERE to_cores.station_id NOT IN (FROM cores)
    GROUP BY to_cores.station_id
)
SELECT station_id, coalesce(role, 'isolated') AS role, hotspot_id, hotspot_stations
FROM urgent
LEFT JOIN (SELECT *, count() OVER (PARTITION BY hotspot_id) AS hotspot_stations FROM members)
    USING (station_id)
