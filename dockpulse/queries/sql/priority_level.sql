SELECT station_id, rebalancing_priority_score, rebalancing_priority_level FROM stations
