SELECT total_rows, unique_stations, unique_time_bins FROM history_audit
