SELECT station, snapshot_id, taken_at, dock_bikes, count(started_at) AS departures
FROM readings
LEFT JOIN dated_trips
    ON start_station = station
    AND started_at >= taken_at AND started_at < taken_at + INTERVAL 1 HOUR
WHERE no_available = 0 AND dock_bikes BETWEEN 0 AND 2
GROUP BY ALL
