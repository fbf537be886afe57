SELECT
    delivery_id,
    min(delivered_at) AS delivered_at,
    count() AS row_count,
    count() FILTER (delivery_id <> first_delivery) AS resent_rows
FROM (
    SELECT
        *,
        first(delivery_id) OVER (
            PARTITION BY ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status,
                lat, lon, name, temp_C, precip_mm, wind_mps
            ORDER BY delivered_at, record_id
        ) AS first_delivery
    FROM snapshot_feed
)
GROUP BY delivery_id
HAVING 4 * resent_rows >= row_count
