"""Storage layer: shared working folders, catalog tables and incrementally loaded tables."""
