SELECT ride_id, user_day_code, idplug_base, user_type, idunplug_base, travel_time, start_station,
       end_station, age, year, month, day, hour, zip_code, source_file, copies
FROM rides
