-- Every station line with its object and its list, each null unless the line has one.
SELECT *, CASE WHEN json_type(doc, '$.stations') = 'ARRAY'
               THEN json_extract(doc, '$.stations[*]') END AS elements
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
                     THEN TRY_CAST(line AS JSON) END AS doc
      FROM (SELECT *, ltrim(raw_line, chr(65279)) AS line FROM snapshot_lines))
