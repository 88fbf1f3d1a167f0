-- Every trip line with the reason, if any, why it cannot be loaded.
SELECT *, split_part(file_name, '_', 1) AS period,
       CASE WHEN doc IS NULL THEN 'malformed_json'
            WHEN NOT list_has_all(json_keys(doc), [
                'user_day_code', 'idplug_base', 'user_type', 'idunplug_base', 'travel_time',
                'idunplug_station', 'ageRange', 'idplug_station', 'unplug_hourTime', 'zip_code'
            ]) THEN 'missing_key'
            WHEN len([
                key FOR key IN ['idplug_base', 'user_type', 'idunplug_base', 'travel_time',
                                'idunplug_station', 'ageRange', 'idplug_station']
                IF json_type(doc, '$.' || key) <> 'NULL' AND (
                    json_type(doc, '$.' || key) NOT IN ('BIGINT', 'UBIGINT')
                    OR TRY_CAST(doc ->> key AS BIGINT) IS NULL
                    OR (key NOT LIKE '%station' AND TRY_CAST(doc ->> key AS INT) IS NULL))
            ]) > 0 THEN 'bad_type'
            WHEN (regexp_full_match(text[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND regexp_full_match(text[12:19], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                  AND TRY_CAST(text[1:10] AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_time'
       END AS reason
FROM (
    SELECT *, (doc -> 'unplug_hourTime') ->> '/$date' AS text
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
                         THEN TRY_CAST(line AS JSON) END AS doc
          FROM (SELECT *, ltrim(raw_line, chr(65279)) AS line FROM trip_lines))
)
