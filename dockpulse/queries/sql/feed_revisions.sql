SELECT
    observation_date,
    count() FILTER (outcome = 'new') AS new_bins,
    count() FILTER (outcome = 'confirmed') AS confirmed_bins,
    count() FILTER (outcome = 'outdated') AS outdated_bins,
    count() FILTER (outcome = 'corrected') AS corrected_bins,
    count() FILTER (outcome = 'corrected' AND changes_state) AS state_changes
FROM (
    SELECT
        f.time_bin::DATE AS observation_date,
        f.state <> h.state AS changes_state,
        CASE
            WHEN h.station_id IS NULL THEN 'new'
            WHEN (f.bikes, f.capacity, f.mechanical, f.ebike, f.status) IS NOT DISTINCT FROM
                (h.bikes, h.capacity, h.mechanical, h.ebike, h.status) THEN 'confirmed'
            WHEN f.ts_utc < h.ts_utc OR (f.ts_utc IS NULL AND h.ts_utc IS NOT NULL) THEN 'outdated'
            ELSE 'corrected'
        END AS outcome
    FROM (
        SELECT * FROM feed
        WHERE station_id IS NOT NULL AND time_bin IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_id, time_bin ORDER BY ts_utc DESC NULLS LAST, record_id DESC
        ) = 1
    ) AS f
    LEFT JOIN readings AS h ON h.station_id = f.station_id AND h.time_bin = f.time_bin
)
GROUP BY observation_date
