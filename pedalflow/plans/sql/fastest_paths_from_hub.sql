WITH RECURSIVE links AS (
    SELECT start_station, end_station,
           list(travel_time ORDER BY travel_time)[(count(*) + 1) // 2] AS cost
    FROM trips
    WHERE start_station <> end_station AND travel_time >= 60
    GROUP BY start_station, end_station
), best (station, seconds, legs) USING KEY (station) AS (
    (SELECT station, 0::BIGINT, 0 FROM rankings
     WHERE role = 'start' AND station IS NOT NULL ORDER BY rank LIMIT 1)
    UNION ALL
    SELECT end_station, min(best.seconds + cost), min(best.legs) + 1
    FROM best
    JOIN links ON start_station = best.station
    LEFT JOIN recurring.best AS known ON known.station = end_station
    WHERE known.station IS NULL OR best.seconds + cost < known.seconds
    GROUP BY end_station
)
SELECT * FROM best
