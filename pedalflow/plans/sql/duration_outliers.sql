SELECT ride_id, start_station, end_station, travel_time,
       CASE WHEN n >= 8 THEN q[2] + 3 * (q[2] - q[1]) END AS limit_seconds,
       coalesce(travel_time > limit_seconds, false) AS is_outlier
FROM (SELECT *, count(*) OVER route AS n,
             quantile_cont(travel_time::DOUBLE, [0.25, 0.75]) OVER route AS q
      FROM rides
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND travel_time > 0
      WINDOW route AS (PARTITION BY start_station, end_station))
