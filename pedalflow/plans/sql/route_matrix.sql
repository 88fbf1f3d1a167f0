WITH routes AS (
    SELECT start_station, end_station, count(*) AS n,
           median(travel_time::DOUBLE) FILTER (travel_time > 0) AS median_seconds
    FROM trips
    WHERE start_station IS NOT NULL AND end_station IS NOT NULL
    GROUP BY ALL
)
SELECT r.start_station, r.end_station, r.n AS rides,
       r.n / sum(r.n) OVER (PARTITION BY r.start_station) AS origin_share,
       coalesce(back.n, 0) AS reverse_rides, r.median_seconds
FROM routes r
LEFT JOIN routes back ON back.start_station = r.end_station AND back.end_station = r.start_station
