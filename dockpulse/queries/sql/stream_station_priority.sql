SELECT
    station_id, total_observations, operational_observations, empty_observations, full_observations,
    rebalancing_priority_score, rebalancing_priority_level
FROM station_marts
WHERE scope = 'feed' AND station_id IS NOT NULL
