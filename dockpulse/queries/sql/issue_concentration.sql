SELECT
    station_id,
    row_number() OVER worst_first AS rank,
    issue_readings,
    issue_readings / sum(issue_readings) OVER () AS share,
    sum(issue_readings) OVER worst_first / sum(issue_readings) OVER () AS cumulative_share
FROM (SELECT station_id, count() AS issue_readings FROM readings WHERE is_issue GROUP BY station_id)
WINDOW worst_first AS (ORDER BY issue_readings DESC, station_id)
