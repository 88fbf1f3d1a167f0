SELECT daypart, count(*) AS rides, avg(travel_time) AS avg_seconds,
       median(travel_time::DOUBLE) AS median_seconds,
       min(travel_time) AS min_seconds, max(travel_time) AS max_seconds
FROM trips
WHERE daypart IS NOT NULL
GROUP BY daypart
