SELECT * EXCLUDE (taken_at, place, activate) FROM records
