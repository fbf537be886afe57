WITH hours AS (
    SELECT
        station_id,
        date_trunc('hour', time_bin) AS hour_start_utc,
        count() FILTER (is_operational) AS operational,
        count() FILTER (is_issue) AS issues
    FROM readings
    GROUP BY ALL
)
SELECT
    own.station_id,
    own.hour_start_utc,
    count() AS hours_present,
    sum(past.operational)::BIGINT AS operational_readings,
    sum(past.issues)::BIGINT AS issue_readings,
    issue_readings / nullif(operational_readings, 0) AS issue_rate
FROM hours AS own
JOIN hours AS past
    ON own.station_id = past.station_id
    AND past.hour_start_utc BETWEEN own.hour_start_utc - INTERVAL 23 HOUR AND own.hour_start_utc
GROUP BY own.station_id, own.hour_start_utc
