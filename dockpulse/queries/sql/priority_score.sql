SELECT station_id, COLUMNS('_pct$'), rebalancing_priority_score FROM stations
