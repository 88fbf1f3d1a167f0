SELECT station, dock, count(*) FILTER (taken) AS unplugs, count(*) FILTER (NOT taken) AS plugs,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM (SELECT idunplug_station AS station, idunplug_base AS dock, true AS taken FROM raw_trips
      UNION ALL
      SELECT idplug_station, idplug_base, false FROM raw_trips)
WHERE station IS NOT NULL AND dock IS NOT NULL
GROUP BY station, dock
