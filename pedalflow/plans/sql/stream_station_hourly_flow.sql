WITH once AS (SELECT DISTINCT * FROM dated_trips)
SELECT station, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
FROM (SELECT start_station AS station, started_at AS moment, true AS leaves FROM once
      UNION ALL
      SELECT end_station, started_at + to_seconds(travel_time), false
      FROM once
      WHERE travel_time >= 0)
WHERE station IS NOT NULL
GROUP BY station, hour_start
