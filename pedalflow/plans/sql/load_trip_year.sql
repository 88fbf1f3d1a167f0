SELECT * EXCLUDE (file_name, line_id) FROM loaded_year
