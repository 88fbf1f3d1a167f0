SELECT file_name, CASE WHEN count(reason) = 0 THEN 'loaded' ELSE 'refused' END AS status,
       count(*) AS lines, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS loaded_rows
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
      FROM checked_lines)
GROUP BY file_name
