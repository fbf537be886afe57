SELECT *, capacity - bikes AS available_docks FROM station_snapshots
