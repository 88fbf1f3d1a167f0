WITH counts AS (
    SELECT start_station AS station, ride_date AS counted, count(*) AS n
    FROM dated_trips
    WHERE start_station IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT DISTINCT station, counted + unnest([0, 7, 14, 21, 28]) AS ride_date FROM counts
), judged AS (
    SELECT station, ride_date,
           coalesce(sum(n) FILTER (counted = ride_date), 0)::BIGINT AS rides,
           coalesce(sum(n) FILTER (ride_date - counted IN (7, 14, 21, 28)), 0) / 4 AS expected
    FROM days
    JOIN counts USING (station)
    WHERE ride_date <= (SELECT max(counted) FROM counts)
    GROUP BY station, ride_date
)
SELECT *, CASE WHEN (rides - expected) ** 2 <= 9 * (expected + 1) THEN 'normal'
               WHEN rides > expected THEN 'high' ELSE 'low' END AS verdict
FROM judged
