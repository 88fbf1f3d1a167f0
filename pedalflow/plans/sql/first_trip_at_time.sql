SELECT * EXCLUDE (file_name, line_id, period)
FROM loaded_year
WHERE hour = '18:00:00'
ORDER BY file_name, line_id
LIMIT 1
