SELECT ride_date, user_type, count(*) AS rides,
       count(DISTINCT code) AS riders,
       count(DISTINCT code) FILTER (code_rides > 1) AS repeat_riders,
       max(code_rides) AS max_rides
FROM (SELECT *, count(code) OVER (PARTITION BY ride_date, user_type, code) AS code_rides
      FROM (SELECT *, nullif(user_day_code, '') AS code FROM rides WHERE started_at IS NOT NULL))
GROUP BY ALL
