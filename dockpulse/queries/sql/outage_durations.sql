SELECT
    station_id,
    state,
    count() AS episodes,
    sum(minutes)::BIGINT AS total_minutes,
    list(minutes ORDER BY minutes)[(count() + 1) // 2] AS median_minutes,
    list(minutes ORDER BY minutes)[(9 * count() + 9) // 10] AS p90_minutes,
    max(minutes) AS longest_minutes
FROM episodes
WHERE state IN ('empty', 'full')
GROUP BY station_id, state
