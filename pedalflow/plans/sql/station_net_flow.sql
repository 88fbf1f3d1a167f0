SELECT station, CASE WHEN hour(moment) BETWEEN 6 AND 18 THEN 'day' ELSE 'night' END AS daypart,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       sum(change)::BIGINT AS net_bikes
FROM (SELECT start_station AS station, started_at AS moment, -1 AS change FROM dated_trips
      UNION ALL
      SELECT end_station, started_at + to_seconds(travel_time), 1
      FROM dated_trips
      WHERE travel_time >= 0)
WHERE station IS NOT NULL
GROUP BY ALL
