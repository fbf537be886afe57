SELECT closed_station_observations, unexpected_status_values FROM history_audit
