SELECT rows_with_negative_counts, bikes_exceeding_capacity, inconsistent_bike_totals
FROM history_audit
