SELECT row_number() OVER (ORDER BY snapshot_id)::INT AS row_no, * EXCLUDE (snapshot_id)
FROM first_records
QUALIFY row_no <= 10
