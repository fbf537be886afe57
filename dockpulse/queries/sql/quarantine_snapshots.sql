SELECT
    ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name,
    temp_C, precip_mm, wind_mps,
    concat_ws(
        ',',
        if(lacks_key, 'missing_key', NULL),
        if(lacks_value, 'missing_value', NULL),
        if(NOT is_operational AND NOT is_closed, 'unexpected_status', NULL),
        if(is_negative, 'negative_count', NULL),
        if(is_over, 'over_capacity', NULL),
        if(is_inconsistent, 'inconsistent_total', NULL)
    ) AS reasons
FROM history
WHERE reasons <> ''
