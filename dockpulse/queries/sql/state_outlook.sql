WITH RECURSIVE
origins AS (SELECT station_id, state, count(next_state) AS transitions FROM readings GROUP BY ALL),
moves AS (
    SELECT station_id, state AS here, next_state AS there, count() / transitions AS chance
    FROM readings
    JOIN origins USING (station_id, state)
    WHERE next_state IS NOT NULL
    GROUP BY station_id, state, next_state, transitions
    UNION ALL
    SELECT station_id, state, state, 1 FROM origins WHERE transitions = 0
),
walk (station_id, state, here, steps, chance) AS (
    SELECT station_id, state, state, 0, 1::DOUBLE FROM origins
    UNION ALL
    SELECT station_id, state, there, steps + 1, sum(walk.chance * moves.chance)
    FROM walk
    JOIN moves USING (station_id, here)
    WHERE steps < 12
    GROUP BY ALL
)
SELECT
    station_id, state, transitions,
    sum(if(here = 'empty', chance, 0)) AS p_empty,
    sum(if(here = 'full', chance, 0)) AS p_full
FROM origins
JOIN walk USING (station_id, state)
WHERE steps = 12
GROUP BY ALL
