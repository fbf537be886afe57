"""Jobs that combine sources and operators and write the results to storage."""
