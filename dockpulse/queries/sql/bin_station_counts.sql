SELECT time_bin, COLUMNS('_stations$') FROM bins
