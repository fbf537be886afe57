SELECT
    CASE WHEN isfinite(temp_C) THEN 5 * floor(temp_C / 5)::BIGINT END AS temperature_from,
    CASE
        WHEN precip_mm IS NULL OR NOT isfinite(precip_mm) OR precip_mm < 0 THEN 'unknown'
        WHEN precip_mm = 0 THEN 'dry'
        WHEN precip_mm < 2.5 THEN 'light'
        ELSE 'heavy'
    END AS rain,
    count() AS readings,
    avg((state = 'empty')::DOUBLE) AS empty_rate,
    avg((state = 'full')::DOUBLE) AS full_rate
FROM readings
WHERE is_operational
GROUP BY ALL
