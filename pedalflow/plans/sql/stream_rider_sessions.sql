WITH marked AS (
    SELECT *, (started_at <= lag(started_at) OVER (PARTITION BY user_day_code ORDER BY started_at)
                             + INTERVAL 1 HOUR) IS NOT TRUE AS opens
    FROM dated_trips
    WHERE user_day_code <> ''
)
SELECT user_day_code, min(started_at) AS first_start, max(started_at) AS last_start,
       count(*) AS rides, coalesce(sum(travel_time), 0)::BIGINT AS travel_seconds
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_day_code ORDER BY started_at) AS session_no
      FROM marked)
GROUP BY user_day_code, session_no
