SELECT field, value, count(*) AS rides
FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
UNPIVOT INCLUDE NULLS (value FOR field IN (
    user_day_code, idplug_base, user_type, idunplug_base, travel_time, start_station, end_station,
    age, year, month, day, hour, zip_code))
GROUP BY field, value
