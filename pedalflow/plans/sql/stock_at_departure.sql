SELECT ride_id, start_station AS station, started_at, snapshot_id, taken_at, name, dock_bikes,
       free_bases
FROM (SELECT * FROM rides WHERE started_at IS NOT NULL) ride
ASOF LEFT JOIN (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY station, taken_at ORDER BY snapshot_id DESC) = 1
) reading ON ride.start_station = reading.station AND ride.started_at >= reading.taken_at
