SELECT *, failures = 0 AS passed FROM check_failures
