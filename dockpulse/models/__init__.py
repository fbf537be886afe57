"""Models trained on the snapshots: forecasts, clusters, effect estimates and anomaly scores."""
