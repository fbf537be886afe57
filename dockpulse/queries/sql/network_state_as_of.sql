WITH observed AS (
    SELECT *
    FROM history
    WHERE station_id IS NOT NULL AND ts_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, observed_at
        ORDER BY ts_utc DESC, tbin_utc DESC, bikes DESC, capacity DESC, mechanical DESC,
            ebike DESC, status DESC
    ) = 1
),
instants AS (
    SELECT
        station_id,
        unnest(generate_series(
            date_trunc('hour', min(observed_at)),
            (SELECT max(observed_at) FROM observed),
            INTERVAL 1 HOUR
        )) AS as_of
    FROM observed
    GROUP BY station_id
)
SELECT
    instants.station_id, as_of, observed_at, status, bikes, capacity,
    observed_at < as_of - INTERVAL 30 MINUTE AS is_stale
FROM instants
ASOF JOIN observed ON instants.station_id = observed.station_id AND as_of >= observed_at
