SELECT duplicate_rows FROM history_audit
