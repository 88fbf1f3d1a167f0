SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, station)::INT AS rank,
       station, count(*) AS rides
FROM (SELECT start_station AS station, ride_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM dated_trips)
WHERE station IS NOT NULL
GROUP BY window_start, station
QUALIFY rank <= 10
