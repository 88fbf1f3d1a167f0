-- The rides after each has been replaced or added by its newest resend.
SELECT _id AS ride_id,
       CASE WHEN resend_id IS NULL THEN 'kept'
            WHEN count(source_file) OVER (PARTITION BY _id) > 0 THEN 'updated'
            ELSE 'inserted' END AS status,
       resend_id, user_day_code, idplug_base, user_type, idunplug_base, travel_time,
       idunplug_station AS start_station, idplug_station AS end_station, agerange AS age,
       unplug_hourtime."$date" AS text, zip_code
FROM (SELECT * FROM raw_trips UNION ALL BY NAME SELECT * FROM trip_resends)
QUALIFY row_number() OVER (
    PARTITION BY _id ORDER BY resend_id DESC NULLS LAST, source_file DESC) = 1
