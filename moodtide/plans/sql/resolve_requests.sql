SELECT * EXCLUDE (pattern) FROM requests
