SELECT
    visit.station_id,
    visit.time_bin,
    if(visit.change > 0, 'drop_off', 'pick_up') AS kind,
    visit.bikes - visit.change AS bikes_before,
    visit.bikes AS bikes_after,
    issue.time_bin AS next_issue_bin
FROM (FROM readings WHERE abs(change) >= 8) AS visit
ASOF LEFT JOIN (FROM readings WHERE is_issue) AS issue
    ON visit.station_id = issue.station_id AND visit.time_bin < issue.time_bin
