SELECT ride_month,
       count(*) FILTER (rain_mm >= 1) AS wet_days, count(*) FILTER (rain_mm < 1) AS dry_days,
       avg(n) FILTER (rain_mm >= 1) AS avg_wet_rides, avg(n) FILTER (rain_mm < 1) AS avg_dry_rides,
       avg_wet_rides / avg_dry_rides AS wet_to_dry
FROM (SELECT ride_month, ride_date, count(*) AS n FROM dated_trips GROUP BY ALL)
JOIN weather_days ON obs_date = ride_date
WHERE isfinite(rain_mm)
GROUP BY ride_month
