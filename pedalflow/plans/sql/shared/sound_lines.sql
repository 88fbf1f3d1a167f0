-- The sound lines of all trip files, as flat trips.
SELECT file_name, line_id,
       CASE WHEN json_type(doc, '$._id') = 'VARCHAR' THEN doc ->> '_id' END AS ride_id,
       doc ->> 'user_day_code' AS user_day_code,
       TRY_CAST(doc ->> 'idplug_base' AS INT) AS idplug_base,
       TRY_CAST(doc ->> 'user_type' AS INT) AS user_type,
       TRY_CAST(doc ->> 'idunplug_base' AS INT) AS idunplug_base,
       TRY_CAST(doc ->> 'travel_time' AS INT) AS travel_time,
       TRY_CAST(doc ->> 'idunplug_station' AS BIGINT) AS start_station,
       TRY_CAST(doc ->> 'idplug_station' AS BIGINT) AS end_station,
       TRY_CAST(doc ->> 'ageRange' AS INT) AS age,
       text[1:4] AS year, text[6:7] AS month, text[9:10] AS day, text[12:19] AS hour,
       doc ->> 'zip_code' AS zip_code, period
FROM checked_lines
WHERE reason IS NULL
