-- Terms that the other files in this folder build on. They favour plainness over speed.
WITH RECURSIVE

-- The rows of all three snapshot tables, with what each says about its station.
described AS (
    SELECT
        *,
        make_timestamp(ts_utc // 1000) AS observed_at,
        make_timestamp(tbin_utc // 1000) AS time_bin,
        timezone('Europe/Paris', timezone('UTC', time_bin)) AS local_time,
        status = 'OK' AS is_operational,
        status = 'CLOSED' AS is_closed,
        is_operational AND bikes = 0 AS is_empty,
        is_operational AND capacity > 0 AND bikes >= capacity AS is_full,
        coalesce(is_empty OR is_full, false) AS is_issue,
        bikes < 0 OR capacity < 0 OR mechanical < 0 OR ebike < 0 AS is_negative,
        bikes > capacity AS is_over,
        bikes <> mechanical + ebike AS is_inconsistent,
        coalesce(is_operational AND NOT (is_negative OR is_over), false) AS is_valid,
        station_id IS NULL OR ts_utc IS NULL OR tbin_utc IS NULL AS lacks_key,
        bikes IS NULL OR capacity IS NULL OR mechanical IS NULL OR ebike IS NULL OR status IS NULL
            OR lat IS NULL OR lon IS NULL OR name IS NULL
            OR temp_C IS NULL OR precip_mm IS NULL OR wind_mps IS NULL AS lacks_value,
        CASE
            WHEN is_closed THEN 'closed'
            WHEN is_empty THEN 'empty'
            WHEN is_full THEN 'full'
            WHEN is_valid THEN 'normal'
            ELSE 'unknown'
        END AS state
    FROM (
        SELECT 'station_snapshots' AS source, * FROM station_snapshots
        UNION ALL BY NAME
        SELECT 'snapshot_feed' AS source, * FROM snapshot_feed
        UNION ALL BY NAME
        SELECT
            'district_snapshots' AS source,
            * REPLACE (epoch_us(ts_utc) * 1000 AS ts_utc, epoch_us(tbin_utc) * 1000 AS tbin_utc)
        FROM district_snapshots
    )
),
history AS (SELECT * FROM described WHERE source = 'station_snapshots'),
feed AS (SELECT * FROM described WHERE source = 'snapshot_feed'),
on_time AS (
    SELECT * FROM feed WHERE epoch_us(delivered_at) <= epoch_us(time_bin + INTERVAL 2 HOUR)
),

-- The sets of rows that marts and readings are taken over, told apart by "scope".
scoped AS NOT MATERIALIZED (
    SELECT 'history' AS scope, * FROM history
    UNION ALL SELECT 'feed', * FROM feed
    UNION ALL SELECT 'on_time', * FROM on_time
    UNION ALL SELECT 'both', * FROM described WHERE source <> 'district_snapshots'
),

staged AS NOT MATERIALIZED (
    SELECT
        scope, record_id, observed_at, time_bin,
        time_bin::DATE AS observation_date,
        hour(time_bin) AS observation_hour,
        dayname(time_bin) AS weekday_name,
        station_id, name AS station_name, lat AS latitude, lon AS longitude, status,
        bikes AS available_bikes, capacity, mechanical AS available_mechanical_bikes,
        ebike AS available_ebikes, capacity - bikes AS available_docks,
        temp_C AS temperature_c, precip_mm AS precipitation_mm, wind_mps AS wind_speed_mps,
        is_closed, is_empty, is_full,
        is_inconsistent AS has_inconsistent_bike_total,
        is_over AS has_bikes_over_capacity,
        is_negative AS has_negative_count
    FROM scoped
),

station_marts AS NOT MATERIALIZED (
    SELECT
        scope,
        station_id,
        last(name ORDER BY name IS NOT NULL, observed_at NULLS FIRST, name) AS station_name,
        last(lat ORDER BY lat IS NOT NULL, observed_at NULLS FIRST, lat) AS latitude,
        last(lon ORDER BY lon IS NOT NULL, observed_at NULLS FIRST, lon) AS longitude,
        min(observed_at) AS first_observation_at,
        max(observed_at) AS last_observation_at,
        count() AS total_observations,
        count() FILTER (is_operational) AS operational_observations,
        count() FILTER (is_closed) AS closed_observations,
        count() FILTER (is_empty) AS empty_observations,
        count() FILTER (is_full) AS full_observations,
        avg(bikes) FILTER (is_valid) AS avg_available_bikes,
        avg(capacity - bikes) FILTER (is_valid) AS avg_available_docks,
        avg(capacity) FILTER (is_operational AND NOT is_negative) AS avg_capacity,
        count() FILTER (is_negative OR is_over OR is_inconsistent) AS quality_issue_observations,
        avg((state = 'empty')::DOUBLE) FILTER (is_operational) AS empty_rate,
        avg((state = 'full')::DOUBLE) FILTER (is_operational) AS full_rate,
        avg((state = 'closed')::DOUBLE) AS closed_rate,
        avg(is_issue::DOUBLE) FILTER (is_operational) AS availability_issue_rate,
        quality_issue_observations / total_observations AS quality_issue_rate,
        round(100 * empty_rate * 100) / 100 AS empty_rate_pct,
        round(100 * full_rate * 100) / 100 AS full_rate_pct,
        round(100 * closed_rate * 100) / 100 AS closed_rate_pct,
        round(100 * availability_issue_rate * 100) / 100 AS availability_issue_rate_pct,
        round(100 * quality_issue_rate * 100) / 100 AS quality_issue_rate_pct,
        availability_issue_rate_pct AS rebalancing_priority_score,
        CASE
            WHEN rebalancing_priority_score < 5 THEN 'LOW'
            WHEN rebalancing_priority_score < 10 THEN 'MEDIUM'
            WHEN rebalancing_priority_score IS NOT NULL THEN 'HIGH'
            ELSE 'NO_OPERATIONAL_DATA'
        END AS rebalancing_priority_level
    FROM scoped
    GROUP BY scope, station_id
),
stations AS (SELECT * EXCLUDE (scope) FROM station_marts WHERE scope = 'history'),
known_stations AS (SELECT * FROM stations WHERE station_id IS NOT NULL),

scoped_bins AS NOT MATERIALIZED (
    SELECT
        scope,
        time_bin,
        count(DISTINCT station_id) AS observed_stations,
        count() FILTER (is_operational) AS operational_stations,
        count() FILTER (is_closed) AS closed_stations,
        count() FILTER (is_empty) AS empty_stations,
        count() FILTER (is_full) AS full_stations,
        coalesce(sum(bikes) FILTER (is_valid), 0)::BIGINT AS network_available_bikes,
        coalesce(sum(capacity - bikes) FILTER (is_valid), 0)::BIGINT AS network_available_docks,
        avg(temp_C) AS temperature_c,
        avg(precip_mm) AS precipitation_mm,
        avg(wind_mps) AS wind_speed_mps
    FROM scoped
    GROUP BY scope, time_bin
),
bins AS (SELECT * EXCLUDE (scope) FROM scoped_bins WHERE scope = 'history'),

hourly_marts AS NOT MATERIALIZED (
    SELECT
        scope,
        hour_start_utc,
        timezone('Europe/Paris', timezone('UTC', hour_start_utc)) AS hour_start_local,
        hour_start_local::DATE AS observation_date,
        hour(hour_start_local) AS observation_hour,
        dayname(hour_start_local) AS weekday_name,
        count() AS time_bins_observed,
        avg(COLUMNS('.*_stations|network_.*')) AS 'avg_\0',
        sum(empty_stations) / nullif(sum(operational_stations), 0) AS empty_station_rate,
        sum(full_stations) / nullif(sum(operational_stations), 0) AS full_station_rate,
        (sum(empty_stations) + sum(full_stations)) / nullif(sum(operational_stations), 0)
            AS availability_issue_rate,
        avg(COLUMNS('temperature_c|precipitation_mm|wind_speed_mps')) AS 'avg_\0',
        round(100 * empty_station_rate * 100) / 100 AS empty_station_rate_pct,
        round(100 * full_station_rate * 100) / 100 AS full_station_rate_pct,
        round(100 * availability_issue_rate * 100) / 100 AS availability_issue_rate_pct
    FROM (SELECT *, date_trunc('hour', time_bin) AS hour_start_utc FROM scoped_bins)
    GROUP BY scope, hour_start_utc
),
hourly AS (SELECT * EXCLUDE (scope) FROM hourly_marts WHERE scope = 'history'),
known_hours AS (SELECT * FROM hourly WHERE hour_start_utc IS NOT NULL),

-- The audit per source, for each UTC date and over all dates.
audits AS (
    SELECT
        source,
        observation_date,
        grouping(observation_date) = 1 AS is_overall,
        count() AS total_rows,
        count(DISTINCT station_id) AS unique_stations,
        count(DISTINCT tbin_utc) AS unique_time_bins,
        count() FILTER (lacks_key) AS missing_key_values,
        count() FILTER (lacks_value) AS rows_with_missing_values,
        count() FILTER (is_negative) AS rows_with_negative_counts,
        count() FILTER (is_over) AS bikes_exceeding_capacity,
        count() FILTER (is_inconsistent) AS inconsistent_bike_totals,
        count() FILTER (is_closed) AS closed_station_observations,
        count() FILTER (NOT is_operational AND NOT is_closed) AS unexpected_status_values,
        count() - count(DISTINCT (station_id, tbin_utc)) AS duplicate_rows
    FROM (SELECT *, time_bin::DATE AS observation_date FROM described)
    GROUP BY source, ROLLUP (observation_date)
),
history_audit AS (
    SELECT coalesce(max(COLUMNS(* EXCLUDE (source, observation_date, is_overall))), 0)
    FROM audits
    WHERE source = 'station_snapshots' AND is_overall
),

-- The profiler's stricter counts.
missing_values (column_name, missing_count) AS (
    FROM (
        UNPIVOT (
            SELECT
                count() - count(COLUMNS(* EXCLUDE (lat, lon, temp_C, precip_mm, wind_mps))),
                count_if(isnan(COLUMNS('^(lat|lon|temp_C|.*_mm|.*_mps)$')) IS NOT FALSE)::BIGINT
            FROM station_snapshots
        ) ON COLUMNS(*)
    )
    WHERE value > 0
),
validity AS (
    SELECT
        count() FILTER (bikes < 0) AS negative_bikes,
        count() FILTER (capacity < 0) AS negative_capacity,
        count() FILTER (is_inconsistent IS NOT FALSE) AS inconsistent_total,
        count() FILTER (is_over) AS over_capacity
    FROM history
),

-- The one row kept per station and bin, and whether it is consecutive with its neighbours.
scoped_readings AS NOT MATERIALIZED (
    SELECT
        *,
        lead(time_bin) OVER series AS next_bin,
        coalesce(lag(time_bin) OVER series = time_bin - INTERVAL 5 MINUTE, false) AS follows,
        CASE WHEN follows THEN lag(state) OVER series END AS previous_state,
        CASE WHEN next_bin = time_bin + INTERVAL 5 MINUTE THEN lead(state) OVER series END
            AS next_state,
        CASE WHEN follows AND is_valid AND lag(is_valid) OVER series
            THEN bikes - lag(bikes) OVER series END AS change
    FROM (
        SELECT *
        FROM scoped
        WHERE station_id IS NOT NULL AND time_bin IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY scope, station_id, time_bin
            ORDER BY ts_utc DESC, tbin_utc DESC, bikes DESC, capacity DESC, mechanical DESC,
                ebike DESC, status DESC, lat DESC, lon DESC, name DESC, temp_C DESC,
                precip_mm DESC, wind_mps DESC
        ) = 1
    )
    WINDOW series AS (PARTITION BY scope, station_id ORDER BY time_bin)
),
readings AS (SELECT * FROM scoped_readings WHERE scope = 'history'),

-- Maximal chains of consecutive readings in one state.
scoped_episodes AS NOT MATERIALIZED (
    SELECT
        scope, station_id, min(time_bin) AS first_bin, max(time_bin) AS last_bin, state,
        5 * count() AS minutes, last(next_state ORDER BY time_bin) AS next_state
    FROM (
        SELECT
            *,
            count() FILTER (state IS DISTINCT FROM previous_state)
                OVER (PARTITION BY scope, station_id ORDER BY time_bin) AS chain
        FROM scoped_readings
    )
    GROUP BY scope, station_id, chain, state
),
episodes AS (SELECT * EXCLUDE (scope) FROM scoped_episodes WHERE scope = 'history'),

positions AS (
    SELECT station_id, lat, lon
    FROM history
    WHERE station_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat, lon) <> (0, 0)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_utc DESC, lat DESC, lon DESC) = 1
),

-- The haversine distance from every station to every other.
distances AS (
    SELECT
        a.station_id,
        b.station_id AS neighbor_id,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
        ))))::BIGINT AS distance_m
    FROM positions AS a
    JOIN positions AS b ON a.station_id <> b.station_id
),

-- Mart rates one per row, as they are stored and as percentages.
mart_rates AS (
    SELECT
        'stations' AS relation, station_id, NULL::TIMESTAMP AS hour_start_utc, rate_name, rate_value
    FROM (UNPIVOT stations ON COLUMNS('_rate') INTO NAME rate_name VALUE rate_value)
    UNION ALL
    SELECT 'hourly', NULL, hour_start_utc, rate_name, rate_value
    FROM (UNPIVOT hourly ON COLUMNS('_rate') INTO NAME rate_name VALUE rate_value)
),

check_failures (relation, kind, subject, failures) AS (
    SELECT 'staging', 'not_null', * FROM (
        UNPIVOT (
            SELECT count() - count(COLUMNS(
                '^(observed_at|time_bin|station_id|station_name|status|is_.*)$'
            ))
            FROM staged WHERE scope = 'history'
        ) ON COLUMNS(*)
    )
    UNION ALL SELECT 'stations', 'not_null', * FROM (
        UNPIVOT (
            SELECT count() - count(COLUMNS(
                '^(station_.*|(total|operational)_observations|.*_level)$'
            ))
            FROM stations
        ) ON COLUMNS(*)
    )
    UNION ALL SELECT 'hourly', 'not_null', * FROM (
        UNPIVOT (
            SELECT count() - count(COLUMNS(
                '^(hour_.*|observation_.*|weekday_name|time_bins_observed|availability_issue_rate)$'
            ))
            FROM hourly
        ) ON COLUMNS(*)
    )
    UNION ALL SELECT 'stations', 'unique', 'station_id', count()
        FROM (SELECT 1 FROM known_stations GROUP BY station_id HAVING count() > 1)
    UNION ALL SELECT 'hourly', 'unique', 'hour_start_utc', count()
        FROM (SELECT 1 FROM known_hours GROUP BY hour_start_utc HAVING count() > 1)
    UNION ALL SELECT 'staging', 'unique_key', '*', count()
        FROM (SELECT 1 FROM history GROUP BY station_id, time_bin HAVING count() > 1)
    UNION ALL SELECT 'staging', 'accepted_values', 'status', count(DISTINCT status)
        FROM history WHERE NOT is_operational AND NOT is_closed
    UNION ALL SELECT 'stations', 'accepted_values', 'rebalancing_priority_level',
            count(DISTINCT rebalancing_priority_level)
        FROM stations
        WHERE rebalancing_priority_level NOT IN ('HIGH', 'MEDIUM', 'LOW', 'NO_OPERATIONAL_DATA')
    UNION ALL SELECT mart, 'rate_range', '*', (
            SELECT count(DISTINCT (station_id, hour_start_utc))
            FROM mart_rates
            WHERE relation = mart AND rate_name LIKE '%_rate' AND rate_value NOT BETWEEN 0 AND 1
        )
        FROM (VALUES ('stations'), ('hourly')) AS marts (mart)
    UNION ALL SELECT 'stations', 'totals', '*',
            ((sum(total_observations) <> (SELECT count() FROM history)) IS TRUE)::BIGINT
        FROM stations
    UNION ALL SELECT 'hourly', 'totals', '*',
            ((sum(time_bins_observed) <> (SELECT count(time_bin) FROM bins)) IS TRUE)::BIGINT
        FROM hourly
)
