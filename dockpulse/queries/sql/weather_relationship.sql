SELECT
    metric,
    count(rate) AS hours,
    CASE WHEN count(DISTINCT round(weather, 9)) > 1 AND count(DISTINCT rate) > 1
        THEN corr(weather, rate) END AS correlation
FROM (VALUES ('temperature'), ('precipitation')) AS metrics (metric)
LEFT JOIN (
    FROM (
        SELECT
            unnest(['temperature', 'precipitation']) AS metric,
            unnest([avg_temperature_c, avg_precipitation_mm]) AS weather,
            availability_issue_rate AS rate
        FROM known_hours
    )
    WHERE isfinite(weather) AND isfinite(rate)
) USING (metric)
GROUP BY metric
