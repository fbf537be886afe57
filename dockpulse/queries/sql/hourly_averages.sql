SELECT hour_start_utc, time_bins_observed, COLUMNS('^avg_(.*_stations|network_.*)$') FROM hourly
