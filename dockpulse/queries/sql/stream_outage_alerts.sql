SELECT station_id, first_bin, first_bin + INTERVAL 25 MINUTE AS alert_bin, last_bin, state AS kind
FROM scoped_episodes
WHERE scope = 'on_time' AND state IN ('empty', 'full') AND minutes >= 30
