WITH used AS (
    SELECT * FROM rides WHERE started_at IS NOT NULL AND travel_time BETWEEN 1 AND 86400
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS bikes
    FROM (SELECT started_at AS moment, 1 AS change FROM used
          UNION ALL SELECT started_at + to_seconds(travel_time), -1 FROM used
          UNION ALL SELECT ride_date::TIMESTAMP, 0 FROM used)
    GROUP BY moment
)
SELECT ride_date, n AS rides, bikes AS peak_bikes, moment AS peak_at
FROM (SELECT ride_date, count(*) AS n FROM used GROUP BY ALL)
JOIN levels ON moment::DATE = ride_date
QUALIFY row_number() OVER (PARTITION BY ride_date ORDER BY bikes DESC, moment) = 1
