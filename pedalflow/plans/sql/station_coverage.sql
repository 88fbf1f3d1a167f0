SELECT station,
       CASE WHEN count(snapshot_id) = 0 THEN 'trips_only'
            WHEN count(role) = 0 THEN 'feed_only' ELSE 'both' END AS status,
       count(*) FILTER (role = 'start') AS departures, count(*) FILTER (role = 'end') AS arrivals,
       count(DISTINCT snapshot_id) AS snapshots
FROM (SELECT idunplug_station AS station, 'start' AS role, NULL AS snapshot_id FROM raw_trips
      UNION ALL SELECT idplug_station, 'end', NULL FROM raw_trips
      UNION ALL SELECT id, NULL, snapshot_id FROM records)
WHERE station IS NOT NULL
GROUP BY station
