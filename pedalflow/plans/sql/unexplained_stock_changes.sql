WITH intervals AS (
    SELECT station, snapshot_id, lag(taken_at) OVER history AS opens, taken_at AS closes,
           dock_bikes::BIGINT - lag(dock_bikes) OVER history AS stock_change
    FROM readings
    WHERE dock_bikes >= 0
    WINDOW history AS (PARTITION BY station ORDER BY taken_at, snapshot_id)
), moves AS (
    SELECT start_station AS place, started_at AS moment, -1 AS change FROM rides
    UNION ALL
    SELECT end_station, started_at + to_seconds(travel_time), 1 FROM rides WHERE travel_time >= 0
)
SELECT station, snapshot_id, stock_change,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       stock_change - arrivals + departures AS unexplained
FROM intervals
LEFT JOIN moves ON place = station AND moment > opens AND moment <= closes
WHERE opens IS NOT NULL
GROUP BY station, snapshot_id, stock_change
