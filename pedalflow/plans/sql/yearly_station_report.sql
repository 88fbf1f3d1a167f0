WITH starts AS (
    SELECT start_station AS station, count(*) AS departures,
           row_number() OVER (ORDER BY count(*) DESC, start_station NULLS LAST)::INT AS start_rank
    FROM loaded_year GROUP BY 1
), ends AS (
    SELECT end_station AS station, count(*) AS arrivals,
           row_number() OVER (ORDER BY count(*) DESC, end_station NULLS LAST)::INT AS end_rank
    FROM loaded_year GROUP BY 1
), listed AS (
    SELECT id AS station, last(name ORDER BY taken_at, name) FILTER (name IS NOT NULL) AS name,
           count(*) FILTER (counts) AS records, count(*) FILTER (counts AND out) AS out_records,
           count(*) FILTER (counts AND NOT out AND dock_bikes = 0) AS empty_records
    FROM (SELECT *, year(taken_at) = 2018 AS counts, (no_available = 1 OR activate = 0) IS TRUE AS out
          FROM polled_stations)
    WHERE id IS NOT NULL GROUP BY 1
)
SELECT station, max(name) AS name,
       coalesce(max(departures), 0) AS departures, coalesce(max(arrivals), 0) AS arrivals,
       max(start_rank) AS start_rank, max(end_rank) AS end_rank,
       coalesce(max(records), 0) AS records, coalesce(max(out_records), 0) AS out_records,
       coalesce(max(empty_records), 0) AS empty_records
FROM (FROM starts UNION ALL BY NAME FROM ends UNION ALL BY NAME FROM listed)
GROUP BY station
