SELECT count(*) FILTER (user_type = 3) AS employee_rides,
       count(*) FILTER (user_type = 2) AS occasional_rides,
       employee_rides / nullif(occasional_rides, 0) AS ratio
FROM raw_trips
