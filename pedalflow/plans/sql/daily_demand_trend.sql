WITH counts AS (
    SELECT ride_date AS counted, count(*) AS n FROM dated_trips GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE
               AS ride_date
    FROM (SELECT DISTINCT date_trunc('month', counted) AS first_day FROM counts)
)
SELECT ride_date,
       coalesce(sum(n) FILTER (counted = ride_date), 0)::BIGINT AS rides,
       coalesce(sum(n) FILTER (counted > ride_date - 7), 0) / 7 AS avg_7d,
       rides - coalesce(sum(n) FILTER (counted = ride_date - 7), 0)::BIGINT AS week_change,
       coalesce(sum(n) FILTER (year(counted) = year(ride_date)), 0)::BIGINT AS year_to_date
FROM calendar
LEFT JOIN counts ON counted <= ride_date
GROUP BY ride_date
