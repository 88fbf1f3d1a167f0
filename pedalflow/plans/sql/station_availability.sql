SELECT station, strftime(taken_at, '%Y%m') AS month, count(*) AS readings,
       count(*) FILTER (working) AS in_service,
       count(*) FILTER (working AND dock_bikes = 0) AS empty_readings,
       count(*) FILTER (working AND free_bases = 0) AS full_readings,
       avg(dock_bikes / total_bases)
           FILTER (working AND total_bases > 0 AND dock_bikes BETWEEN 0 AND total_bases) AS avg_fill
FROM (SELECT *, activate = 1 AND no_available = 0 AS working FROM readings)
GROUP BY ALL
