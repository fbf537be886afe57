SELECT * FROM history_audit
