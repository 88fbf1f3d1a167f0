SELECT period, count(*) AS rides, count(*) - count(DISTINCT ride_id) AS repeats,
       count(*) FILTER (started_at IS NULL) AS bad_time,
       count(*) FILTER (user_type IS NULL OR user_type NOT BETWEEN 0 AND 3) AS bad_user_type,
       count(*) FILTER (age IS NULL OR age NOT BETWEEN 0 AND 6) AS bad_age,
       count(*) FILTER (travel_time IS NULL OR travel_time < 1) AS bad_duration,
       count(*) FILTER (start_station IS NULL OR end_station IS NULL) AS no_station,
       count(*) FILTER (user_day_code IS NULL OR user_day_code = '') AS no_rider
FROM trips
GROUP BY period
