SELECT user_type, age, count(*) AS rides, sum(metres) / 1000 AS total_km,
       total_km / (sum(travel_time) / 3600) AS speed_kmh
FROM trips
JOIN distances ON station = start_station AND neighbour = end_station
WHERE travel_time BETWEEN 60 AND 7200
GROUP BY user_type, age
