SELECT station_id, quality_issue_observations FROM stations
