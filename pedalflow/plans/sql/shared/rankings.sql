-- Every station's place in each role.
SELECT role,
       row_number() OVER (
           PARTITION BY role ORDER BY count(*) DESC, station NULLS LAST)::INT AS rank,
       station, count(*) AS rides
FROM (SELECT 'start' AS role, idunplug_station AS station FROM raw_trips
      UNION ALL
      SELECT 'end', idplug_station FROM raw_trips)
GROUP BY role, station
