-- Every delivered row in flat form, with its daypart and its start where it has them.
SELECT *, CAST(started_at AS DATE) AS ride_date, strftime(started_at, '%Y%m') AS ride_month
FROM (
    SELECT _id AS ride_id, user_day_code, idplug_base, user_type, idunplug_base, travel_time,
           idunplug_station AS start_station, idplug_station AS end_station, agerange AS age,
           text[1:4] AS year, text[6:7] AS month, text[9:10] AS day, text[12:19] AS hour,
           zip_code, source_file, split_part(source_file, '_', 1) AS period, text,
           CASE WHEN regexp_full_match(text[12:13], '0[0-5]|19|2[0-3]') THEN 'night'
                WHEN regexp_full_match(text[12:13], '[0-9]{2}') THEN 'day' END AS daypart,
           CASE WHEN regexp_full_match(text[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND regexp_full_match(text[12:19], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 AND text[1:4] <> '0000'
                THEN TRY_CAST(text[1:10] || ' ' || text[12:19] AS TIMESTAMP) END AS started_at
    FROM (SELECT *, unplug_hourtime."$date" AS text FROM raw_trips)
)
