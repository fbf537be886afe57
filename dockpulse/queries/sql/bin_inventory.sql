SELECT time_bin, network_available_bikes, network_available_docks FROM bins
