WITH marked AS (
    SELECT
        *,
        if(state = 'normal', [bikes, mechanical, ebike], NULL) AS counts,
        follows AND counts = lag(counts) OVER (PARTITION BY station_id ORDER BY time_bin) AS is_same
    FROM readings
),
chained AS (
    SELECT
        *,
        count() FILTER (is_same IS NOT TRUE)
            OVER (PARTITION BY station_id ORDER BY time_bin) AS chain
    FROM marked
)
SELECT station_id, min(time_bin) AS first_bin, max(time_bin) AS last_bin, count() AS readings, bikes
FROM chained
GROUP BY station_id, chain, bikes
HAVING count() >= 72
