WITH stocks AS (SELECT station_id, time_bin, bikes FROM readings WHERE is_valid),
pairs AS (FROM distances WHERE distance_m <= 500 AND station_id < neighbor_id),
shared AS (
    SELECT pairs.station_id, neighbor_id, a.bikes AS ours, b.bikes AS theirs
    FROM pairs
    JOIN stocks AS a USING (station_id)
    JOIN stocks AS b ON b.station_id = neighbor_id AND b.time_bin = a.time_bin
)
SELECT
    station_id, neighbor_id, distance_m,
    count(ours) AS shared_bins,
    count() FILTER (ours = 0 AND theirs = 0) AS both_empty_bins,
    CASE WHEN count(DISTINCT ours) > 1 AND count(DISTINCT theirs) > 1
        THEN corr(ours, theirs) END AS correlation
FROM pairs
LEFT JOIN shared USING (station_id, neighbor_id)
GROUP BY ALL
