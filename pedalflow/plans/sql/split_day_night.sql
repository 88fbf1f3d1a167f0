SELECT daypart, user_day_code, idplug_base, user_type, idunplug_base, travel_time, start_station,
       end_station, age, year, month, day, hour, zip_code
FROM trips
WHERE daypart IS NOT NULL
