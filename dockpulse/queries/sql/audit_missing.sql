SELECT missing_key_values, rows_with_missing_values FROM history_audit
