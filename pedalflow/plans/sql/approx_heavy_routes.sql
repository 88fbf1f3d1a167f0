SELECT start_station, end_station, count(*) AS rides, (sum(count(*)) OVER ())::BIGINT AS total_rides
FROM trips
WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
QUALIFY count(*) * 1000 >= total_rides
