SELECT station, count(*) AS riders,
       count(*) FILTER (n > 1) AS repeat_riders,
       count(*) FILTER (n > 1 AND last_station = station) AS returning_riders,
       returning_riders / nullif(repeat_riders, 0) AS return_share
FROM (SELECT first(start_station ORDER BY started_at, ride_id) AS station,
             last(end_station ORDER BY started_at, ride_id) AS last_station, count(*) AS n
      FROM rides
      WHERE started_at IS NOT NULL AND user_day_code <> ''
      GROUP BY ride_date, user_day_code)
WHERE station IS NOT NULL
GROUP BY station
