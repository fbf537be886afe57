WITH days AS (
    SELECT
        station_id,
        local_time::DATE AS local_date,
        avg(is_issue::DOUBLE) AS issue_rate,
        median(issue_rate) OVER (PARTITION BY station_id) AS usual_rate
    FROM readings
    WHERE is_operational
    GROUP BY station_id, local_date
    HAVING count() >= 144
)
SELECT
    *,
    greatest(0.01, median(abs(issue_rate - usual_rate)) OVER (PARTITION BY station_id)) AS spread,
    0.6745 * abs(issue_rate - usual_rate) > 3.5 * spread AS is_unusual
FROM days
