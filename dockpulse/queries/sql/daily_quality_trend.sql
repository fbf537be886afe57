SELECT * EXCLUDE (is_overall) FROM audits WHERE NOT is_overall
