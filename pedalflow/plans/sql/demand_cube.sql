SELECT grouping(season, daypart, user_type, age)::INT AS rolled_up,
       season, daypart, user_type, age, count(*) AS rides, avg(travel_time) AS avg_seconds
FROM (SELECT *, ['winter', 'spring', 'summer', 'autumn'][quarter(started_at)] AS season
      FROM dated_trips)
GROUP BY CUBE (season, daypart, user_type, age)
HAVING count(*) > 0
