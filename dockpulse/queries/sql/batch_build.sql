SELECT *
FROM (
    SELECT
        unnest(['validate', 'land', 'load', 'stage']) AS step,
        unnest([if(count() > 0, 'passed', 'failed'), 'written', 'created', 'published']) AS action,
        count() AS row_count
    FROM history
    UNION ALL SELECT 'station_mart', 'built', count() FROM stations
    UNION ALL SELECT 'hourly_mart', 'built', count() FROM hourly
    UNION ALL SELECT 'checks', if(count() = 0, 'passed', 'failed'), count()
        FROM check_failures WHERE failures > 0
)
WHERE step = 'validate' OR EXISTS (FROM history)
