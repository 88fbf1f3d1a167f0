SELECT start_station, daypart,
       row_number() OVER (
           PARTITION BY start_station, daypart ORDER BY count(*) DESC, end_station)::INT AS rank,
       end_station, count(*) AS rides
FROM trips
WHERE daypart IS NOT NULL AND start_station <> end_station
GROUP BY start_station, daypart, end_station
QUALIFY rank <= 3
