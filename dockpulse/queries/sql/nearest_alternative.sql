WITH stranded AS (
    SELECT station_id, time_bin, state AS kind
    FROM readings SEMI JOIN positions USING (station_id)
    WHERE is_issue
),
best AS (
    SELECT stranded.station_id, stranded.time_bin, neighbor_id AS alternative_id, distance_m
    FROM stranded
    JOIN distances USING (station_id)
    JOIN readings AS other ON other.station_id = neighbor_id AND other.time_bin = stranded.time_bin
    WHERE distance_m <= 500 AND is_valid AND if(kind = 'empty', bikes > 0, bikes < capacity)
    QUALIFY row_number() OVER (
        PARTITION BY stranded.station_id, stranded.time_bin ORDER BY distance_m, neighbor_id
    ) = 1
)
SELECT * FROM stranded LEFT JOIN best USING (station_id, time_bin)
