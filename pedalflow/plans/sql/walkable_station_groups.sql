WITH RECURSIVE reached (station, member) AS (
    SELECT station, station FROM positions
    UNION
    SELECT reached.station, neighbour
    FROM reached
    JOIN distances ON distances.station = member AND round(metres) <= 200
)
SELECT reached.station, min(member) AS group_id, count(*) AS group_size,
       coalesce(sum(rides), 0)::BIGINT AS group_departures
FROM reached
LEFT JOIN rankings ON role = 'start' AND rankings.station = member
GROUP BY reached.station
