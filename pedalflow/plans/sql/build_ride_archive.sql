SELECT ride_id, period, CAST(concat(year, '-', month, '-', day, ' ', hour) AS TIMESTAMP) AS started_at,
       user_day_code, idplug_base, user_type, idunplug_base, travel_time, start_station, end_station,
       age, zip_code, count(*) OVER ride AS copies
FROM sound_lines
WINDOW ride AS (PARTITION BY ride_id, CASE WHEN ride_id IS NULL THEN line_id END)
QUALIFY (file_name, line_id) = max((file_name, line_id)) OVER ride
