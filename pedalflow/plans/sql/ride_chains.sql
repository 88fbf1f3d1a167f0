WITH linked AS (
    SELECT *, (start_station = lag(end_station) OVER rider
               AND epoch(started_at) - lag(epoch(started_at) + travel_time) OVER rider
                   BETWEEN 0 AND 600) IS NOT TRUE AS opens
    FROM rides
    WHERE started_at IS NOT NULL AND user_day_code <> '' AND travel_time >= 0
    WINDOW rider AS (PARTITION BY ride_date, user_day_code ORDER BY started_at, ride_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER rider AS journey, row_number() OVER rider AS leg
    FROM linked
    WINDOW rider AS (PARTITION BY ride_date, user_day_code ORDER BY started_at, ride_id)
)
SELECT first(ride_id ORDER BY leg) AS first_ride, user_day_code, min(started_at) AS started_at,
       first(start_station ORDER BY leg) AS start_station,
       last(end_station ORDER BY leg) AS end_station,
       count(*) AS legs, sum(travel_time)::BIGINT AS riding_seconds
FROM numbered
GROUP BY ride_date, user_day_code, journey
