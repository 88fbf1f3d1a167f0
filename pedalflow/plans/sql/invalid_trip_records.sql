SELECT line_id, file_name, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL
