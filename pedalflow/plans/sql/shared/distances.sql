-- The haversine distance between every two stations.
SELECT a.station, b.station AS neighbour,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
FROM positions a
JOIN positions b ON a.station <> b.station
