SELECT ride_id, ride_month, started_at,
       ['winter', 'spring', 'summer', 'autumn'][quarter(started_at)] AS season, daypart,
       CASE user_type WHEN 0 THEN 'undefined' WHEN 1 THEN 'annual'
                      WHEN 2 THEN 'occasional' WHEN 3 THEN 'employee' END AS user_label,
       CASE age WHEN 0 THEN 'undefined' WHEN 1 THEN '0-16' WHEN 2 THEN '17-18' WHEN 3 THEN '19-26'
                WHEN 4 THEN '27-40' WHEN 5 THEN '41-65' WHEN 6 THEN 'over 65' END AS age_label,
       start_station, end_station, travel_time, user_day_code, zip_code
FROM dated_trips
