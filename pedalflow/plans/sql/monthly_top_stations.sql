WITH places AS (
    SELECT ride_month, 12 * year(ride_date) + month(ride_date) AS month_no,
           start_station AS station, count(*) AS rides,
           row_number() OVER (
               PARTITION BY ride_month ORDER BY count(*) DESC, start_station)::INT AS rank
    FROM dated_trips
    WHERE start_station IS NOT NULL
    GROUP BY ride_month, month_no, start_station
)
SELECT now.ride_month, now.rank, now.station, now.rides,
       earlier.rank AS previous_rank, coalesce(earlier.rides, 0) AS previous_rides
FROM places now
LEFT JOIN places earlier ON earlier.station = now.station AND earlier.month_no = now.month_no - 1
WHERE now.rank <= 10
