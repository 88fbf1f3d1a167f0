SELECT ride_month, count(*) AS rides,
       count(*) FILTER (daypart = 'day') AS day_rides,
       count(*) FILTER (daypart = 'night') AS night_rides,
       count(DISTINCT ride_date) AS active_days, count(*) / active_days AS avg_daily_rides
FROM dated_trips
GROUP BY ride_month
