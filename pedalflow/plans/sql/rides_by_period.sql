SELECT period, count(*) AS rides, count(*) FILTER (ride_month < period) AS late_rides,
       count(*) FILTER (started_at IS NULL) AS undated_rides
FROM trips
GROUP BY period
