SELECT
    station_id,
    trim(last(name ORDER BY uses, name) FILTER (folded = latest)) AS station_name,
    count(DISTINCT folded) AS names,
    count() AS spellings
FROM (
    SELECT
        *, first(folded) OVER (PARTITION BY station_id ORDER BY last_used DESC, name DESC) AS latest
    FROM (
        SELECT
            station_id, name, lower(nfc_normalize(trim(name))) AS folded,
            count() AS uses, max(ts_utc) AS last_used
        FROM history
        WHERE station_id IS NOT NULL AND trim(name) <> ''
        GROUP BY ALL
    )
)
GROUP BY station_id
