WITH cells AS (
    SELECT user_type, isodow(started_at)::INT AS weekday, hour(started_at)::INT AS start_hour,
           count(*) AS rides
    FROM dated_trips
    GROUP BY ALL
), weekdays AS (
    SELECT isodow(started_at)::INT AS weekday, count(DISTINCT ride_date) AS dates
    FROM dated_trips
    GROUP BY ALL
)
SELECT user_type, weekday, start_hour AS hour, rides,
       rides / sum(rides) OVER (PARTITION BY user_type) AS share, rides / dates AS avg_rides
FROM cells
JOIN weekdays USING (weekday)
