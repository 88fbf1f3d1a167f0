SELECT * EXCLUDE (snapshot_id) FROM first_records
