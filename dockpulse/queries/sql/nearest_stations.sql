SELECT
    distances.station_id,
    row_number() OVER (PARTITION BY distances.station_id ORDER BY distance_m, neighbor_id) AS rank,
    neighbor_id,
    distance_m,
    rebalancing_priority_level AS neighbor_level
FROM distances
JOIN stations ON stations.station_id = neighbor_id
QUALIFY rank <= 3
