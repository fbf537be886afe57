SELECT
    station_id,
    count() FILTER (is_valid) AS valid_observations,
    avg(mechanical) FILTER (is_valid) AS avg_mechanical_bikes,
    avg(ebike) FILTER (is_valid) AS avg_ebikes,
    sum(ebike) FILTER (is_valid) / nullif(sum(mechanical + ebike) FILTER (is_valid), 0)
        AS ebike_share,
    avg((bikes > 0 AND ebike = 0)::DOUBLE) FILTER (is_valid) AS no_ebike_rate
FROM history
WHERE station_id IS NOT NULL
GROUP BY station_id
