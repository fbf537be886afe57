WITH RECURSIVE
spells AS (
    SELECT *, row_number() OVER (ORDER BY first_bin, station_id) AS spell
    FROM episodes SEMI JOIN positions USING (station_id)
    WHERE state = 'empty'
),
links AS MATERIALIZED (
    SELECT a.spell, b.spell AS linked
    FROM spells AS a
    JOIN distances USING (station_id)
    JOIN spells AS b ON b.station_id = neighbor_id
    WHERE distance_m <= 500 AND a.first_bin <= b.last_bin AND b.first_bin <= a.last_bin
),
reach (spell, reached) AS (
    SELECT spell, spell FROM spells
    UNION
    SELECT linked, reached FROM reach JOIN links USING (spell)
)
SELECT
    first(station_id ORDER BY spell) AS first_station_id,
    min(first_bin) AS first_bin,
    max(last_bin) AS last_bin,
    count(DISTINCT station_id) AS stations,
    count() AS spells,
    sum(minutes // 5)::BIGINT AS empty_readings
FROM spells
JOIN (SELECT spell, min(reached) AS event FROM reach GROUP BY spell) USING (spell)
GROUP BY event
