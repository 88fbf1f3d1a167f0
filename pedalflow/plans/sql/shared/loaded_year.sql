-- The sound lines of the twelve files of 2018, as flat trips.
SELECT * EXCLUDE (ride_id)
FROM sound_lines
WHERE regexp_full_match(file_name, '2018(0[1-9]|1[0-2])_Usage_Bikes\.json')
